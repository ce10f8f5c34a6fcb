"""Tests that upserts are idempotent and independent of update order and batching."""

from __future__ import annotations

import pytest

from plumbline.operators.upsert import upsert
from plumbline.runtime import checkpoint, create_local_dataframe
from tests.support.frames import assert_rows_equal

OLDER_ROWS = [(2, "old", 1, 10), (3, "old", 1, 11), (4, "loses the tie", 5, 12)]
NEWER_ROWS = [(2, None, 2, 13), (3, "new", 2, 9), (4, "wins the tie", 5, 14)]


@pytest.mark.parametrize(
    "pieces",
    [
        [OLDER_ROWS + NEWER_ROWS + NEWER_ROWS],
        [OLDER_ROWS, NEWER_ROWS],
        [NEWER_ROWS, OLDER_ROWS],
        [NEWER_ROWS, [], OLDER_ROWS + NEWER_ROWS],
    ],
)
def test_upsert_replaces_entire_row_with_latest_version(spark, pieces):
    target_df = create_local_dataframe(
        spark, [(1, "untouched"), (2, "first")], "id int, note string"
    )
    for batch in pieces:
        updates_df = create_local_dataframe(
            spark, batch, "id int, note string, day int, serial int"
        )
        target_df = checkpoint(upsert(target_df, updates_df, "id", ["day", "serial"]))
    assert_rows_equal(
        target_df,
        [
            (1, "untouched", None, None, "kept"),
            (2, None, 2, 13, "updated"),
            (3, "new", 2, 9, "inserted"),
            (4, "wins the tie", 5, 14, "inserted"),
        ],
    )
