import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, list_data_files, create_df
from tests.tables import ORDERS
from tillworks.sources.catalog import (
    create_table,
    insert_rows,
    register_input_views,
    register_view,
)


def test_insert_matches_columns_by_name_and_overwrite_replaces_all_partitions(
    spark, tmp_path
):
    create_table(
        create_df(spark, [("a", "1")], "kind string, text string"),
        "notes",
        str(tmp_path / "notes"),
        ["kind"],
    )
    (file,) = list_data_files(tmp_path / "notes/kind=a")
    assert file.name.endswith(".snappy.parquet")

    insert_rows(create_df(spark, [("b", "2")], "kind string, text string"), "notes")
    assert_same_rows(
        spark.table("notes").select("kind", "text").collect(), [("a", "1"), ("b", "2")]
    )

    insert_rows(
        create_df(spark, [("3", "c")], "text string, kind string"),
        "notes",
        overwrite=True,
    )
    assert_same_rows(
        spark.table("notes").select("kind", "text").collect(), [("c", "3")]
    )


def test_replacing_a_table_never_deletes_data_files(spark, tmp_path):
    create_table(spark.range(3), "numbers", str(tmp_path / "old"))
    with pytest.raises(FileExistsError):
        create_table(spark.range(5), "numbers", str(tmp_path / "old"), replace=True)
    create_table(spark.range(5), "numbers", str(tmp_path / "new"), replace=True)
    assert (
        spark.table("numbers").count(),
        spark.read.parquet(str(tmp_path / "old")).count(),
    ) == (5, 3)

    spark.range(7).write.saveAsTable("managed_numbers")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        create_table(
            spark.range(5), "managed_numbers", str(tmp_path / "other"), replace=True
        )
    assert spark.table("managed_numbers").count() == 7


def test_insert_into_a_missing_table_fails(spark):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        insert_rows(spark.range(1), "no_such_table")


def test_char_and_varchar_lengths_are_enforced(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE codes (padded CHAR(4), short VARCHAR(2)) USING parquet LOCATION '{tmp_path}'"
    )
    insert_rows(
        create_df(spark, [("ab", "cd")], "padded string, short string"), "codes"
    )
    assert_same_rows(spark.table("codes").collect(), [("ab  ", "cd")])
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        insert_rows(
            create_df(spark, [("ab", "too long")], "padded string, short string"),
            "codes",
        )


def test_only_global_views_are_visible_to_other_sessions(spark):
    other_session = spark.newSession()
    assert not other_session.catalog.tableExists(
        register_view(spark.range(2), "own_numbers")
    )
    assert (
        other_session.table(
            register_view(spark.range(2), "shared_numbers", all_sessions=True)
        ).count()
        == 2
    )


def test_input_tables_can_be_queried_by_name(spark, awkward_dir):
    session = spark.newSession()
    register_input_views(session, awkward_dir)
    assert session.sql("SELECT count(*) FROM retail_orders").first()[0] == len(ORDERS)
