"""Fitted imputation and one-hot encoding that can be applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from plumbline.functions import sql
from plumbline.operators.lookup import lookup_level_values
from plumbline.regression.spec import ModelSpec


class Feature(NamedTuple):
    """One column of a design matrix: a numeric term, a dummy variable, or their interaction."""

    term: str | None = None
    field: str | None = None
    level: str | None = None

    @property
    def name(self) -> str:
        """The feature name: ``<term>``, ``<field>_<level>`` or ``<field>_<level>_x_<term>``."""
        if self.field is None:
            return self.term
        dummy = f"{self.field}_{self.level}"
        return dummy if self.term is None else f"{dummy}_x_{self.term}"


@dataclass(frozen=True)
class Encoder:
    """Encodes raw rows as numeric features, using medians and levels from the training data.

    Terms are derived before imputation, so a missing square is imputed with the median of the
    squares. Every training level except the first (the reference level) has a dummy variable.
    Unseen levels have none, so they are treated as the reference level.

    Attributes:
        spec: The model specification.
        medians: Each numeric term's training median. A term without one is dropped.
        levels: Each categorical field's training levels in UTF-8 byte order.
    """

    spec: ModelSpec
    medians: Mapping[str, float]
    levels: Mapping[str, Sequence[str]]

    def dummies(self, field: str) -> Sequence[str]:
        """Return the levels of ``field`` that have a dummy variable."""
        return self.levels[field][1:]

    def features(self) -> list[Feature]:
        """Return the design matrix columns in order: numeric terms, dummies, then interactions."""
        return [
            Feature(term, field, level)
            for term, field in self.blocks()
            for level in ([None] if field is None else self.dummies(field))
        ]

    def impute(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and the imputed numeric terms. Dropped terms are all null."""
        imputed_exprs = {
            term.name: self._filled(term.name) for term in self.spec.numeric
        }
        return df.selectExpr(
            *sql.quote_identifiers(keep), *sql.alias_expressions(imputed_exprs)
        )

    def design_matrix(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and a ``features`` array of one double per feature."""
        index_cols = {
            field: f"_dummy_{i}" for i, field in enumerate(self.spec.categorical)
        }
        for field, index_col in index_cols.items():
            level_indices = {
                level: [index] for index, level in enumerate(self.dummies(field))
            }
            df, lookup_expr = lookup_level_values(df, field, level_indices)
            df = df.selectExpr(
                "*", f"CAST(coalesce(get({lookup_expr}, 0), -1) AS INT) AS {index_col}"
            )

        array_exprs = [sql.numbers([])]
        for term, field in self.blocks():
            value = "1D" if term is None else self._filled(term)
            if field is None:
                array_exprs.append(f"array({value})")
            else:
                array_exprs.append(
                    _one_hot_array_expr(
                        index_cols[field], value, len(self.dummies(field))
                    )
                )
        return df.selectExpr(
            *sql.quote_identifiers(keep),
            f"concat({', '.join(array_exprs)}) AS features",
        )

    def blocks(self) -> list[tuple[str | None, str | None]]:
        """Return the (term, field) key of each feature block, excluding dropped terms."""
        spec = self.spec
        return [
            *((term.name, None) for term in spec.numeric if term.name in self.medians),
            *((None, field) for field in spec.categorical),
            *(
                (cross.term, cross.field)
                for cross in spec.crosses
                if cross.term in self.medians
            ),
        ]

    def _filled(self, name: str) -> str:
        if name not in self.medians:
            return "CAST(NULL AS DOUBLE)"
        term = next(term for term in self.spec.numeric if term.name == name)
        return term.filled(sql.number(self.medians[name]))


def to_sparse_entries(matrix_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a design matrix's nonzero entries: ``keep``, ``slot`` (0-based) and ``cell_value``."""
    entries_df = matrix_df.selectExpr(
        *sql.quote_identifiers(keep), "posexplode_outer(features) AS (slot, cell_value)"
    )
    return entries_df.where("cell_value != 0")


def _one_hot_array_expr(position: str, value: str, size: int) -> str:
    """Build SQL for an array of ``size`` zeros, with ``value`` at ``position`` if that is >= 0."""
    before = f"array_repeat(0D, {position})"
    after = f"array_repeat(0D, {size - 1} - {position})"
    return f"IF({position} < 0, {after}, concat({before}, array({value}), {after}))"
