import os
import subprocess
import sys
from pathlib import Path

from tillworks.session import session_settings, get_shuffle_partitions

PRINT_SETTINGS_SCRIPT = """
from tillworks.session import build_session
spark = build_session(master="local[1]", settings={"spark.sql.shuffle.partitions": "3"})
print(*map(spark.conf.get, ["spark.sql.session.timeZone", "spark.sql.shuffle.partitions", "spark.ui.enabled"]))
"""


def test_config_precedence_is_explicit_settings_then_submit_options_then_defaults():
    submit_args = "--conf spark.sql.session.timeZone=Asia/Tokyo --conf spark.sql.shuffle.partitions=5 pyspark-shell"
    stdout = subprocess.check_output(
        [sys.executable, "-c", PRINT_SETTINGS_SCRIPT],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args},
        text=True,
        timeout=180,
    )
    assert stdout.split()[-3:] == ["Asia/Tokyo", "3", "false"]


def test_get_shuffle_partitions_returns_count_before_aqe_coalescing(spark):
    assert get_shuffle_partitions(spark) == 8
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000"}
    ):
        assert get_shuffle_partitions(spark) == 4000
