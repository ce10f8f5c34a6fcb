"""The common row layout read by every pass of a model fit.

A packed row has three columns, regardless of the model: ``fold``, ``values`` (an array of the
numeric terms, null or non-finite where missing) and ``levels`` (an array of the categorical terms).
Spark caches arrays and converts them to Arrow about twice as fast as separate columns, and the
fixed schema lets the passes reuse the same compiled code for every model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.regression.spec import ModelSpec


def pack_terms(
    df: DataFrame,
    spec: ModelSpec,
    folds: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pack the terms of ``spec`` into arrays, retaining ``keep``. The fold defaults to 0."""
    values = sql.array(term.product for term in spec.numeric)
    levels = sql.array(map(sql.level, spec.categorical))
    return df.select(
        *sql.quote_identifiers(keep),
        (F.expr("0L") if folds is None else folds).alias("fold"),
        F.expr(f"CAST({values} AS ARRAY<DOUBLE>) AS values"),
        F.expr(f"CAST({levels} AS ARRAY<STRING>) AS levels"),
    )
