from itertools import product

from tests.support import evaluate_column_function
from tillworks.functions.text import escape_line_breaks, unescape_line_breaks
from tillworks.functions.udfs import register_functions, text_length, title_case

NAMES = ["o'bel-VEK 3rd", "ßig ǆem", "ΟΔΥΣΣΕΥΣ", "ﬁn\t𠀋x", "", None]
EXPECTED_TITLE_CASE = ["O'Bel-Vek 3Rd", "Ssig ǅem", "Οδυσσευς", "Fin\t𠀋X", "", None]
EXPECTED_LENGTHS = [13, 7, 8, 5, 0, None]


def test_escaping_produces_single_line_and_round_trips(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("\\\n\rnr", repeat=length)
    ]
    escaped = evaluate_column_function(spark, escape_line_breaks, texts)
    assert not any("\n" in line or "\r" in line for line in escaped)
    assert evaluate_column_function(spark, unescape_line_breaks, escaped) == texts


def test_udfs_apply_to_any_string_column(spark):
    assert evaluate_column_function(spark, title_case, NAMES) == EXPECTED_TITLE_CASE
    assert evaluate_column_function(spark, title_case, [None]) == [None]
    assert evaluate_column_function(spark, text_length, NAMES) == EXPECTED_LENGTHS


def test_title_case_matches_python_for_mixed_ascii_and_non_ascii_batch(spark):
    texts = [f"aB{chr(code_point)}cD" for code_point in range(0x250)]
    assert evaluate_column_function(spark, title_case, texts) == [
        text.title() for text in texts
    ]


def test_udfs_are_callable_from_sql(spark):
    session = spark.newSession()
    register_functions(session)
    result = session.sql(
        "SELECT title_case(:name), text_length(:name)", {"name": NAMES[0]}
    )
    assert result.first() == (EXPECTED_TITLE_CASE[0], EXPECTED_LENGTHS[0])
