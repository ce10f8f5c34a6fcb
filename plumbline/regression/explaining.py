"""Attribute predictions to input fields, relative to a reference row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.regression.model import LinearModel


def explain(
    model: LinearModel,
    df: DataFrame,
    reference: Mapping[str, float | str],
    keep: Sequence[str],
) -> DataFrame:
    """Compute each field's contribution to a row's prediction, relative to ``reference``.

    A field's ``effect`` is the mean of two marginal contributions: the gain from substituting the
    row's value into the reference, and the loss from substituting the reference value into the row.
    Terms are recomputed after each substitution, so the effect includes the field's squares,
    interactions and dummies. As long as no term has more than two fields, the effects are Shapley
    values and sum to the difference between the two predictions. No shuffle is required.

    Returns:
        One row per input row and reference ``field``, with the ``keep`` columns, ``effect``, the
        row's ``prediction`` and the reference's ``example_prediction``.
    """

    def predict_with_mask(
        input_df: DataFrame, output_col: str, mask_template: str
    ) -> DataFrame:
        masked_cols = {
            field: F.when(
                F.expr(mask_template.format(sql.text(field))), F.col("_own")[field]
            ).otherwise(value)
            for field, value in reference.items()
        }
        return model.predict(input_df.withColumns(masked_cols), output_col)

    original_df = df.select(
        *sql.quote_identifiers(keep),
        F.struct(*sql.quote_identifiers(reference)).alias("_own"),
    )
    scored_df = predict_with_mask(
        predict_with_mask(original_df, "prediction", "true"),
        "example_prediction",
        "false",
    )
    exploded_df = scored_df.drop(*reference).withColumn(
        "field", F.explode(F.lit(list(reference)))
    )
    swapped_df = predict_with_mask(
        predict_with_mask(exploded_df, "_with", "field = {}"), "_without", "field != {}"
    )
    effect_expr = (
        "((_with - example_prediction) + (prediction - _without)) / 2 AS effect"
    )
    prediction_cols = ("prediction", "example_prediction")
    return swapped_df.selectExpr(
        *sql.quote_identifiers(keep), "field", effect_expr, *prediction_cols
    )
