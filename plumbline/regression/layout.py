"""Column layout of the wide, sparse matrix shared by all models and folds.

Imputation and encoding differ between folds, but every feature is a linear combination of these
columns. The layout has a dummy for every level and two columns for every numeric term: its value
(0 if missing) and a 0/1 missing indicator. Imputing with any median is then::

    imputed = value + median * is_missing

The layout's cross-products can therefore be summed once per fold and reused for every fit.

Columns are arranged in groups: one for all rows, and one for the rows of each level. A group starts
with a 0/1 membership indicator (its *head*), which is the constant 1 for the all-rows group. The
value and missing indicator of each of its terms follow. The all-rows group contains every term; a
level's group contains the terms that interact with its field.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.operators.exact_products import Block, Expander, Products
from plumbline.operators.gram import as_matrix
from plumbline.operators.sparse import SparseMatrix
from plumbline.regression.model import LinearModel
from plumbline.regression.spec import ModelSpec


class Layout:
    """Column layout of the wide matrix. The field ``None`` always denotes the all-rows group.

    Args:
        spec: Every term that any model will use, plus the target as a numeric term.
        levels: All levels of each categorical field in the rows to be expanded, sorted.

    Attributes:
        terms: The numeric terms in each field's groups.
        heads: For each column, the index of its group's membership indicator.
    """

    def __init__(self, spec: ModelSpec, levels: Mapping[str, Sequence[str]]) -> None:
        self.spec = spec
        self.levels = {field: list(levels[field]) for field in spec.categorical}
        self.terms = {None: [term.name for term in spec.numeric]}
        for field in spec.categorical:
            self.terms[field] = [
                cross.term for cross in spec.crosses if cross.field == field
            ]

        self.width, self._heads, heads = 0, {}, []
        for field, terms in self.terms.items():
            n_groups = 1 if field is None else len(self.levels[field])
            group_width = 1 + 2 * len(terms)
            self._heads[field] = self.width + group_width * np.arange(n_groups)
            heads.append(self._heads[field].repeat(group_width))
            self.width += group_width * n_groups
        self.heads = np.concatenate(heads)
        self._numbers = {
            field: {level: i for i, level in enumerate(field_levels)}
            for field, field_levels in self.levels.items()
        }

    def columns(self, term: str | None = None, field: str | None = None) -> np.ndarray:
        """Return the index of ``term``'s value (default: the head) in each group of ``field``."""
        return self._heads[field] + (
            0 if term is None else 1 + 2 * self.terms[field].index(term)
        )

    def expander(self) -> Expander:
        """Return an executor-side function that expands a packed batch into one block per field."""
        vocabularies = [
            pa.array(field_levels, pa.large_string())
            for field_levels in self.levels.values()
        ]
        heads = [self._heads[field] for field in self.levels]
        source_columns = [
            [
                0,
                *(
                    self.columns(term)[0] + offset
                    for term in self.terms[field]
                    for offset in (0, 1)
                ),
            ]
            for field in self.levels
        ]

        def expand(batch: pa.RecordBatch) -> tuple[np.ndarray, list[Block]]:
            values = as_matrix(batch["values"])
            is_missing = ~np.isfinite(values)
            shared = np.ones((len(values), 1 + 2 * values.shape[1]))
            shared[:, 1::2], shared[:, 2::2] = (
                np.where(is_missing, 0.0, values),
                is_missing,
            )

            blocks = [Block(np.zeros(len(values), np.int64), shared)]
            for i, vocabulary in enumerate(vocabularies):
                level_indices = pc.index_in(
                    pc.list_element(batch["levels"], i), vocabulary
                ).to_numpy()
                blocks.append(
                    Block(heads[i][level_indices], shared[:, source_columns[i]])
                )
            return batch["fold"].to_numpy(), blocks

        return expand

    def multiplier(
        self, weights: SparseMatrix
    ) -> Callable[[Sequence[Block]], np.ndarray]:
        """Return an executor-side function that multiplies expanded rows by ``weights``.

        For each field, the closure captures only the weight columns that use that field.
        """
        tables = []
        for field, heads in self._heads.items():
            group_width = 1 + 2 * len(self.terms[field])
            field_weights = weights.take(
                (heads[:, None] + np.arange(group_width)).ravel()
            )
            used_cols = (
                np.arange(weights.shape[1])
                if field is None
                else np.unique(field_weights.columns)
            )
            table = (
                field_weights.take(columns=used_cols)
                .dense()
                .reshape(len(heads), group_width, len(used_cols))
            )
            tables.append(
                (heads, used_cols, np.ascontiguousarray(table.transpose(1, 2, 0)))
            )

        def multiply(blocks: Sequence[Block]) -> np.ndarray:
            product = tables[0][2][:, :, 0].T @ blocks[0].values.T
            for block, (heads, used_cols, table) in zip(blocks[1:], tables[1:]):
                if len(used_cols):
                    level_indices = heads.searchsorted(block.starts)
                    for level_weights, values in zip(table, block.values.T):
                        product[used_cols] += (
                            level_weights.take(level_indices, axis=1) * values
                        )
            return product.T

        return multiply

    def residual_weights(self, models: Sequence[LinearModel]) -> SparseMatrix:
        """Return one weight column w per model, such that ``wide @ w`` is target minus prediction."""
        entries = []
        for model_idx, model in enumerate(models):
            weights = np.zeros(self.width)
            weights[0], weights[self.columns(model.target)] = -model.intercept, 1.0
            for (term, field), effects in model.effects().items():
                level_indices = (
                    [0]
                    if field is None
                    else [self._numbers[field][level] for level in effects]
                )
                columns = self.columns(term, field)[level_indices]
                weights[columns] = np.negative(list(effects.values()))
                if term is not None:
                    weights[columns + 1] = (
                        weights[columns] * model.encoder.medians[term]
                    )
            (nonzero_indices,) = weights.nonzero()
            entries.append((nonzero_indices, model_idx, weights[nonzero_indices]))
        return SparseMatrix.of((self.width, len(models)), *entries)

    def adopt(self, products: Products, source: Layout) -> Products:
        """Reindex cross-products from ``source``, which may differ only by lacking some levels."""
        offsets = np.zeros(source.width, np.int64)
        for field, levels in source.levels.items():
            level_indices = [self._numbers[field][level] for level in levels]
            offsets[source._heads[field]] = (
                self._heads[field][level_indices] - source._heads[field]
            )
        return products.moved(
            np.arange(source.width) + offsets[source.heads], self.width
        )
