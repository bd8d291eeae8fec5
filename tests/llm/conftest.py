import pytest

from tests.llm.support import write_corpus


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a factory that writes the given rows as corpus tables and returns their directory."""
    return lambda **rows_by_table: write_corpus(tmp_path / "corpus", rows_by_table)
