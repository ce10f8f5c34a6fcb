"""A fitted linear model that scores rows using only Spark SQL.

Effects of low-cardinality fields are inlined in a single expression. Effects of high-cardinality
fields are joined from a lookup table, whose size is measured first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.lookup import lookup_level_values
from plumbline.regression.encoding import Encoder
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import create_local_dataframe

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """Fitted preprocessing and least-squares coefficients for scoring raw rows.

    Attributes:
        encoder: The terms with their training medians and levels.
        target: The column that the model predicts.
        coefficients: One per encoded feature, in the feature's original units.
        intercept: The prediction when every feature is 0.
        n_rows: The number of training rows.
        rank: The number of linearly independent features in the training data.
        cv_mae: The cross-validated mean absolute error, if it has been measured.
    """

    encoder: Encoder
    target: str
    coefficients: tuple[float, ...]
    intercept: float
    n_rows: int
    rank: int
    cv_mae: float | None = None

    @classmethod
    def untrained(cls, spec: ModelSpec, target: str) -> LinearModel:
        """Create a model for an empty training set. It has no features and predicts null."""
        return cls(
            Encoder(spec, {}, dict.fromkeys(spec.categorical, ())),
            target,
            (),
            0.0,
            0,
            0,
        )

    @property
    def spec(self) -> ModelSpec:
        """The model specification."""
        return self.encoder.spec

    def effects(self) -> dict[tuple[str | None, str | None], dict[str | None, float]]:
        """Return coefficients keyed by (term, field), then level (``None`` if there is no field)."""
        coefficients = iter(self.coefficients)
        return {
            (term, field): dict(
                zip(self.encoder.dummies(field) if field else [None], coefficients)
            )
            for term, field in self.encoder.blocks()
        }

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to raw rows, handling missing values and unseen levels."""
        return _predict(df, [self], "0" if self.n_rows else "int(NULL)", output_col)

    def predict_range(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` with ``low`` and ``high`` bounds at +/- one cross-validated MAE.

        The range is the typical error, not a confidence interval, and is not clipped at zero.
        """
        margin = F.lit(self.cv_mae).cast("double")
        prediction = F.col("prediction")
        return self.predict(df).withColumns(
            {"low": prediction - margin, "high": prediction + margin}
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Add ``actual``, ``prediction`` and their difference, ``residual``."""
        scored_df = self.predict(
            df.withColumn("actual", F.expr(sql.finite(self.target)))
        )
        return scored_df.withColumn("residual", F.col("actual") - F.col("prediction"))

    def marginal_effects(self, df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
        """Add each numeric field's marginal effect, summed over all terms that use it.

        ``fields`` maps output column names to numeric fields. Each effect is evaluated at the
        row's values and is null if a required value is missing.
        """
        enriched_df, coef_exprs = _build_coefficient_exprs(
            df, [self], "0", self.spec.crosses
        )
        effects = {}
        for output_col, field in fields.items():
            summands = [
                f"{coef_exprs[term.name]} * {term.factors.count(field)} * {term.over(field).filled()}"
                for term in self.spec.numeric
                if field in term.factors
            ]
            effects[output_col] = F.expr(" + ".join(["0D", *summands]))
        return enriched_df.withColumns(effects).drop(
            *enriched_df.columns[len(df.columns) :]
        )

    def named_coefficients(self) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs for the intercept, then each encoded feature."""
        names = [feature.name for feature in self.encoder.features()]
        return [(INTERCEPT, self.intercept), *zip(names, self.coefficients)]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return ``model``, ``feature``, ``coefficient`` and, for numeric terms, ``fill_value``."""
        features = self.encoder.features()
        fill_values = [
            None,
            *(self.encoder.medians.get(feature.term) for feature in features),
        ]
        records = [
            (self.spec.name, name, coefficient, fill_value)
            for (name, coefficient), fill_value in zip(
                self.named_coefficients(), fill_values
            )
        ]
        schema = "model string, feature string, coefficient double, fill_value double"
        return create_local_dataframe(spark, records, schema)

    def top_coefficients(self, spark: SparkSession, count: int = 25) -> DataFrame:
        """Return the top ``count`` unscaled coefficients by magnitude, with an intercept column."""
        ranked = sorted(
            self.named_coefficients()[1:], key=lambda entry: (-abs(entry[1]), entry[0])
        )
        n_omitted = max(len(ranked) - count, 0)
        records = [
            (
                name,
                rank,
                coefficient,
                coefficient > 0,
                self.spec.name,
                self.intercept,
                n_omitted,
            )
            for rank, (name, coefficient) in enumerate(ranked[:count], start=1)
        ]
        schema = (
            "feature string, size_rank int, coefficient double, raises_price boolean, "
            "model string, intercept double, n_omitted int"
        )
        return create_local_dataframe(spark, records, schema)


def predict_by_fold(
    df: DataFrame,
    models: Mapping[int, LinearModel],
    fold_col: str,
    output_col: str = "prediction",
) -> DataFrame:
    """Score each row with its fold's model, predicting null for folds without one.

    The models share one specification, so a single expression scores all of them and only the
    constants are looked up by fold.
    """
    if not models:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    index_expr = f"CASE {sql.quote_identifier(fold_col)} "
    index_expr += (
        "".join(f"WHEN {fold:d} THEN {i} " for i, fold in enumerate(models)) + "END"
    )
    return _predict(df, list(models.values()), index_expr, output_col)


def _predict(
    df: DataFrame, models: Sequence[LinearModel], index_expr: str, output_col: str
) -> DataFrame:
    """Score each row with the model at the index given by the SQL expression ``index_expr``."""
    spec = models[0].spec
    level_terms = [*((field, None) for field in spec.categorical), *spec.crosses]
    enriched_df, coef_exprs = _build_coefficient_exprs(
        df, models, index_expr, level_terms
    )
    summands = [coef_exprs[None]]
    for term in spec.numeric:
        medians = sql.numbers(
            model.encoder.medians.get(term.name, 0.0) for model in models
        )
        summands.append(
            f"{coef_exprs[term.name]} * {term.filled(f'get({medians}, {index_expr})')}"
        )
    scored_df = enriched_df.withColumn(output_col, F.expr(" + ".join(summands)))
    return scored_df.drop(*enriched_df.columns[len(df.columns) :])


def _build_coefficient_exprs(
    df: DataFrame,
    models: Sequence[LinearModel],
    index_expr: str,
    level_terms: Sequence[tuple[str, str | None]],
) -> tuple[DataFrame, dict[str | None, str]]:
    """Build per-row SQL expressions for each numeric term's slope and the intercept (key ``None``).

    Each expression is a constant plus the row's level effects for the matching (field, term) pairs
    in ``level_terms``. The expressions must be evaluated against the returned DataFrame.
    """
    tables = [
        model.effects() | {(None, None): {None: model.intercept}} for model in models
    ]
    summands_by_term = {}
    for term in (None, *(term.name for term in models[0].spec.numeric)):
        constants = sql.numbers(
            table.get((term, None), {}).get(None, 0.0) for table in tables
        )
        summands_by_term[term] = [f"get({constants}, {index_expr})"]
    for field, term in level_terms:
        effects_by_model = [table.get((term, field), {}) for table in tables]
        levels = dict.fromkeys(
            level for effects in effects_by_model for level in effects
        )
        effects_by_level = {
            level: [effects.get(level, 0.0) for effects in effects_by_model]
            for level in levels
        }
        df, lookup_expr = lookup_level_values(df, field, effects_by_level)
        summands_by_term[term].append(f"coalesce(get({lookup_expr}, {index_expr}), 0D)")
    return df, {
        term: f"({' + '.join(summands)})" for term, summands in summands_by_term.items()
    }
