"""Local SparkSession setup for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(shared_dir: str) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared_dir)
        .config("spark.sql.warehouse.dir", f"{shared_dir}/warehouse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
