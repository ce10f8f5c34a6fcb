"""Monitor a trained model's error on streaming data against a constant baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions import sql
from plumbline.operators.columns import select_columns
from plumbline.regression.model import LinearModel
from plumbline.sources.versions import read_published
from plumbline.streaming.batches import AVAILABLE_NOW, MicroBatch, Pace, start_batches


def start_monitor(
    messages_df: DataFrame,
    model: LinearModel,
    baseline_prediction: float,
    output_dir: str,
    *,
    key: str,
    time: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate messages by ``key`` and accumulate prediction errors by the month of ``time``.

    Messages without a finite target are ignored. There is no watermark, so late messages always
    update their month.
    """

    def process_batch(batch: MicroBatch) -> None:
        errors_df = model.residuals(batch.rows).selectExpr(
            f"date_format({sql.quote_identifier(time)}, 'yyyy-MM') AS month",
            "1L AS n_messages",
            "abs(residual) AS absolute_error",
            "residual * residual AS squared_error",
            f"abs(actual - {sql.number(baseline_prediction)}) AS baseline_error",
        )
        batch.write("months", batch.accumulate("months", errors_df, ["month"]))

    projected_df = select_columns(
        messages_df, [key, time, model.target, *model.spec.fields]
    )
    deduplicated_df = projected_df.where(sql.is_finite(model.target)).dropDuplicates(
        [key]
    )
    return start_batches(deduplicated_df, output_dir, process_batch, pace)


def read_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read monthly ``n_messages``, ``mae``, ``rmse``, ``baseline_mae`` and ``beats_baseline``."""
    return read_published(spark, output_dir, "months").selectExpr(
        "month",
        "n_messages",
        "absolute_error / n_messages AS mae",
        "sqrt(squared_error / n_messages) AS rmse",
        "baseline_error / n_messages AS baseline_mae",
        "absolute_error < baseline_error AS beats_baseline",
    )
