from datetime import datetime

from tests.support import assert_same_rows, create_df
from tillworks.plans.changes.status_history import StatusHistory

CHANGES_SCHEMA = (
    "update_id bigint, order_id bigint, changed_at timestamp_ntz, order_status string"
)


def at(hour):
    return datetime(2024, 1, 1, hour)


def test_late_arriving_changes_split_and_merge_stored_periods(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    other_order = (2, 1, None, at(1), None, 9)

    def ingest(*changes):
        history.add(create_df(spark, changes, CHANGES_SCHEMA))
        return history.read().collect()

    merged = [(1, 1, "OPEN", at(1), None, 1), other_order]
    assert_same_rows(
        ingest(
            (1, 1, at(1), "OPEN"),
            (2, 1, at(3), "OPEN"),
            (9, 2, at(1), None),
            (8, 3, None, "X"),
        ),
        merged,
    )

    split = [
        (1, 1, "OPEN", at(1), at(2), 1),
        (1, 2, "HOLD", at(2), at(3), 3),
        (1, 3, "OPEN", at(3), None, 2),
    ]
    assert_same_rows(ingest((3, 1, at(2), "HOLD")), [*split, other_order])
    history.compact()
    assert_same_rows(ingest((4, 1, at(2), "OPEN"), (3, 1, at(2), "HOLD")), merged)
