"""Jobs that ingest and profile a directory of raw CSV sales exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing.market import HousingDataset
from plumbline.housing.schema import export_layout
from plumbline.operators.levels import level_counts
from plumbline.runtime import new_scratch_path
from plumbline.sources.csv import infer_types, read_lines, scan_csv
from plumbline.sources.versions import new_version


def load_exports(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed sales table and quarantine malformed lines."""
    with new_version(
        spark, output_dir or new_scratch_path(spark, "loaded-exports")
    ) as version_dir:
        return scan_csv(spark, csv_dir, export_layout()).write(version_dir).accepted()


def load_any_exports(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load schemaless exports into a table, using header column names and inferred types."""
    with new_version(
        spark, output_dir or new_scratch_path(spark, "inferred-exports")
    ) as version_dir:
        return scan_csv(spark, csv_dir).write(version_dir).accepted()


def export_types(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Infer the exports' column types, ignoring null markers so numeric columns stay numeric."""
    return infer_types(read_lines(spark, csv_dir))


def export_level_counts(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Count levels in the exports, keeping the codebook's "not present" codes such as ``NA``."""
    codebook = HousingDataset(spark, data_dir).codebook()
    layout = export_layout(
        {field: codebook.codes.get(field, ()) for field in codebook.categorical}
    )
    return level_counts(
        scan_csv(spark, csv_dir, layout).accepted(), codebook.categorical
    )
