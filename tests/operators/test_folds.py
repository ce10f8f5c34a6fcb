"""Tests that fold assignment and rank binning are deterministic by key and cover every row."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from plumbline.operators.folds import (
    summarize_folds,
    fold_split,
    kfold_assign,
    kfold_balanced,
)
from plumbline.operators.rank_bins import rank_bin
from plumbline.runtime import create_local_dataframe
from plumbline.sources.tables import write_table
from tests.support.brute_force import assign_folds
from tests.support.frames import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


def test_hash_folds_match_md5_of_seed_and_key(spark):
    keys = [0, 1, -7, 2**63 - 1, *range(100, 140)]
    df = create_local_dataframe(spark, zip(keys), "id bigint")
    assert_rows_equal(
        kfold_assign(df, "id", seed=45), zip(keys, assign_folds(keys, seed=45))
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(13, [3, 3, 3, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_balanced_folds_assign_remainder_to_first_folds(spark, n_rows, sizes):
    assigned_rows = kfold_balanced(spark.range(n_rows), "id").collect()
    assert Counter(row.fold for row in assigned_rows) == dict(enumerate(sizes))


def test_balanced_folds_are_randomized_and_independent_of_partitioning(spark):
    df = spark.range(2000)
    assigned_df = kfold_balanced(df, "id")
    assert "Exchange" not in get_physical_plan(assigned_df)
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        kfold_balanced(df.repartition(3), "id")
    )
    assert collect_sorted_rows(assigned_df) != collect_sorted_rows(
        kfold_balanced(df, "id", seed=43)
    )

    folds = np.array([row.fold for row in assigned_df.orderBy("id").collect()])
    assert 0.1 < np.mean(folds[1:] == folds[:-1]) < 0.3
    for chunk in folds.reshape(5, -1):
        assert all(
            0.05 < proportion < 0.35 for proportion in np.bincount(chunk) / len(chunk)
        )


def test_rank_bin_breaks_ties_by_key_beyond_double_precision(spark):
    keys = [-(2**63), -3, -2, 5, 2**32, 2**62, 2**62 + 1, 2**62 + 2]
    sorted_rows = [(0.5, 9), *((1.0, key) for key in keys), (2.0, -9)]
    df = create_local_dataframe(spark, reversed(sorted_rows), "x double, id bigint")

    binned_df = df.withColumn(
        "bin", rank_bin(df, ["x"], "id", lambda n: [1, 3, 7, 8, 8, n])
    )
    expected_bins = [0, 1, 1, 2, 2, 2, 2, 3, 5, 5]
    assert_rows_equal(
        binned_df,
        [(*row, bin_index) for row, bin_index in zip(sorted_rows, expected_bins)],
    )


def test_rank_bin_rejects_boundary_between_duplicate_rows(spark):
    df = create_local_dataframe(spark, [(1.0, 1), (1.0, 1)], "x double, id bigint")
    with pytest.raises(ValueError, match="not unique"):
        rank_bin(df, ["x"], "id", lambda n: [1])


def test_fold_split_uses_partition_pruning(spark, tmp_path):
    assigned_df = kfold_assign(spark.range(100), "id")
    train_df, validation_df = fold_split(
        write_table(assigned_df, f"{tmp_path}/t", partition_by=["fold"]), 2
    )

    assert {row.fold for row in validation_df.collect()} == {2}
    assert collect_sorted_rows(train_df.union(validation_df)) == collect_sorted_rows(
        assigned_df
    )
    assert "PartitionFilters: [isnotnull(fold" in get_physical_plan(validation_df)


def test_empty_split_has_zero_count_and_null_aggregates(spark):
    df = create_local_dataframe(
        spark, [(1, 10.0, 0), (4, 5.0, 0)], "id bigint, y double, fold int"
    )
    assert_rows_equal(
        summarize_folds(df, "id", "y", n_folds=2),
        [
            (0, "train", 0, None, None, None),
            (0, "validation", 2, 15.0, 1, 4),
            (1, "train", 2, 15.0, 1, 4),
            (1, "validation", 0, None, None, None),
        ],
    )
