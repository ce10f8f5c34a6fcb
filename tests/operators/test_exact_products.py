"""Tests for exact cross-products of arbitrary doubles and for sparse matrix operations."""

from __future__ import annotations

from decimal import Context, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from plumbline.operators.exact_products import Block, Products, sum_products
from plumbline.operators.gram import as_matrix
from plumbline.operators.sparse import SparseMatrix
from plumbline.runtime import create_local_dataframe


def test_subtracting_fold_from_total_gives_exact_training_sums(spark):
    rng = np.random.default_rng(0)
    extreme_values = rng.choice([-1, 1], 60) * 10.0 ** rng.uniform(-320, 308, 60)
    values = np.column_stack(
        [extreme_values, rng.normal(size=60), rng.integers(0, 2**53, 60)]
    )
    folds = np.arange(60) % 3 - 1
    levels = rng.integers(0, 4, 60)

    def expand_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, list[Block]]:
        level = batch["level"].to_numpy()
        ones = np.ones((len(batch), 1))
        blocks = [Block(0 * level, as_matrix(batch["xs"])), Block(3 + level, ones)]
        return batch["fold"].to_numpy(), blocks

    df = create_local_dataframe(
        spark, zip(folds, levels, values), "fold long, level long, xs array<double>"
    )
    products_by_fold = sum_products(df, expand_batch, 7)
    train_products = Products.total(7, products_by_fold.values()).less(
        products_by_fold[-1]
    )

    to_fractions = np.frompyfunc(Fraction, 1, 1)
    train_matrix = to_fractions(np.hstack([values, np.eye(4)[levels]])[folds != -1])
    with localcontext(Context(prec=4000)):
        assert (
            to_fractions(train_products.precise().dense())
            == train_matrix.T @ train_matrix
        ).all()


@given(st.integers(0, 10**6), st.integers(0, 5), st.integers(0, 5), st.integers(0, 5))
def test_sparse_operations_match_dense(seed, n_rows, n_inner, n_cols):
    rng = np.random.default_rng(seed)
    a = rng.integers(-1, 2, (n_rows, n_inner)) * 1.5
    b = rng.integers(-1, 2, (n_inner, n_cols)) * 2.0
    row_indices = rng.permutation(n_rows)[:3]
    col_indices = rng.permutation(n_inner)[:3]

    sparse = SparseMatrix.from_dense(a)
    assert np.array_equal(sparse @ b, a @ b)
    assert np.array_equal((sparse @ SparseMatrix.from_dense(b)).dense(), a @ b)
    assert np.array_equal(
        sparse.take(row_indices, col_indices).T.dense(),
        a[np.ix_(row_indices, col_indices)].T,
    )
    assert np.array_equal(sparse.row_products(sparse), (a * a).sum(axis=1))
