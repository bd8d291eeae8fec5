from importlib import resources

from tillworks.cli import build_parser, run
from tillworks.llm.__main__ import COMMANDS


def test_documentation_lists_every_job():
    readme = (resources.files("tillworks.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    assert all(f"`{job.__name__}`" in readme for job in COMMANDS)


def test_cli_options_are_passed_to_job(spark, corpus, tmp_path):
    data_dir = corpus(documents=[(doc_id, "text") for doc_id in range(6)])
    argv = [
        "document_shards",
        "--data-dir",
        data_dir,
        "--shards",
        "3",
        "--save-to",
        str(tmp_path / "out"),
    ]
    run(spark, build_parser(COMMANDS).parse_args(argv))
    assert dict(
        spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().collect()
    ) == {0: 2, 1: 2, 2: 2}
