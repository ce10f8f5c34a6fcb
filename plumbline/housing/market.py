"""Load a housing market's input tables from a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from plumbline.functions import sql
from plumbline.functions.folds import DEFAULT_SEED, hash_fold
from plumbline.housing.candidates import FULL_MODEL, term_named
from plumbline.housing.schema import CLOSING_FIELDS, PRICE, SALE_KEY
from plumbline.regression.fitting import summarize
from plumbline.regression.model import LinearModel
from plumbline.regression.selection import Selection, select_model
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import collect_bounded
from plumbline.sources.tables import read_input_table

# The codebook and model specs are config tables, with one row per field or model.
_MAX_CONFIG_ROWS = 10_000
_CODEBOOK_COLUMNS = (
    "field string, kind string, known_at_listing boolean, codes array<string>"
)
_MODEL_SPEC_COLUMNS = "rung int, model string, numeric_terms array<string>, categorical_terms array<string>"


class FieldEntry(NamedTuple):
    """Codebook metadata for one field. Without ``codes``, any value is allowed."""

    field: str
    kind: str
    known_at_listing: bool
    codes: Sequence[str]


@dataclass(frozen=True)
class Codebook:
    """A data dictionary with the kind, availability and allowed values of each sale field."""

    entries: Sequence[FieldEntry]

    @property
    def numeric(self) -> list[str]:
        """The numeric field names."""
        return [entry.field for entry in self.entries if entry.kind == "numeric"]

    @property
    def categorical(self) -> list[str]:
        """The categorical field names, regardless of data type."""
        return [entry.field for entry in self.entries if entry.kind == "categorical"]

    @property
    def closing_fields(self) -> list[str]:
        """The fields that are not known until a sale closes."""
        return [entry.field for entry in self.entries if not entry.known_at_listing]

    @property
    def codes(self) -> dict[str, list[str]]:
        """The allowed values of each constrained field."""
        return {
            entry.field: [code for code in entry.codes if code is not None]
            for entry in self.entries
            if entry.codes
        }

    def listing_fields(self) -> ModelSpec:
        """Build a model spec from all numeric and categorical fields known at listing time."""
        listing_codebook = Codebook(
            [entry for entry in self.entries if entry.known_at_listing]
        )
        return ModelSpec(
            "listing fields", listing_codebook.numeric, listing_codebook.categorical
        )


@dataclass(frozen=True)
class HousingDataset:
    """A reader for a data directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_input_table(self.spark, self.data_dir, name)

    def sales(self, spread: bool = False) -> DataFrame:
        """Read all sales. With ``spread``, even a small table is partitioned across all cores."""
        partition_key = SALE_KEY if spread else None
        return read_input_table(
            self.spark, self.data_dir, "home_sales", spread_by=partition_key
        )

    def priced_sales(self, spread: bool = True) -> DataFrame:
        """Read sales with a finite price, the only rows usable for training."""
        return self.sales(spread).where(sql.is_finite(PRICE))

    def codebook(self) -> Codebook:
        """Load the codebook, sorted by field name."""
        rows = self._settings("codebook", _CODEBOOK_COLUMNS)
        return Codebook([FieldEntry(*row) for row in rows])

    def ladder(self) -> list[ModelSpec]:
        """Load the candidate model specs, simplest first. Raise if any uses a closing field."""
        specs = [
            ModelSpec(name, map(term_named, numeric), categorical, rung=rank)
            for rank, name, numeric, categorical in self._settings(
                "model_specs", _MODEL_SPEC_COLUMNS
            )
        ]
        for spec in specs:
            spec.refuse(CLOSING_FIELDS)
        return specs

    def spec(self, name: str = FULL_MODEL) -> ModelSpec:
        """Look up a candidate model spec by name, defaulting to the full model."""
        for spec in self.ladder():
            if spec.name == name:
                return spec
        raise ValueError(f"model_specs has no model {name}.")

    def full_model(self) -> LinearModel:
        """Fit the full model on all priced sales. If there are none, the model predicts null."""
        spec = self.spec()
        return summarize(self.priced_sales(), [spec], PRICE).try_fit(spec)

    def selection(self) -> Selection:
        """Cross-validate the candidate models on the shared folds."""
        return select_model(self.priced_sales(), self.ladder(), PRICE, sale_folds())

    def _settings(self, name: str, schema: str) -> list[tuple]:
        config_df = read_input_table(self.spark, self.data_dir, name, schema=schema)
        return sorted(collect_bounded(config_df, _MAX_CONFIG_ROWS, f"rows in {name}"))


def sale_folds(seed: int = DEFAULT_SEED) -> Column:
    """Assign each sale to one of the five folds shared by all house-price models."""
    return hash_fold(SALE_KEY, seed=seed)
