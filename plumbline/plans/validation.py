"""Jobs that split sales into folds and evaluate models on held-out data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.housing.market import HousingDataset, sale_folds
from plumbline.housing.schema import PRICE, SALE_KEY
from plumbline.operators import folds
from plumbline.operators.levels import fill_category
from plumbline.regression import validation
from plumbline.regression.diagnostics import error_metrics
from plumbline.regression.fitting import summarize, training_set
from plumbline.regression.preprocessing import audit_folds
from plumbline.regression.selection import repeat_selection, select_model
from plumbline.regression.spec import BASELINE
from plumbline.runtime import run_concurrently, new_scratch_path, create_local_dataframe
from plumbline.sources.reports import write_report
from plumbline.sources.versions import new_version, publish_table

#: The holdout fold for jobs that use a single train/validation split.
VALIDATION_FOLD = 0

#: The default fold assignment seeds for :func:`repeated_cv`.
REPEAT_SEEDS = (42, 43, 44, 45, 46)

#: The default (fold count, seed) pairs for :func:`equal_fold_selection`.
EQUAL_SPLITS = ((5, 42), (10, 7))

#: The minimum number of earlier sales required to backtest a month.
MIN_BACKTEST_SALES = 200


def model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the candidate models and select the simplest within 1% of the best.

    Writes the ``leaderboard`` table and a ``display`` copy with formatted numbers.
    """
    leaderboard = HousingDataset(spark, data_dir).selection().leaderboard
    tables = {
        "leaderboard": leaderboard.table(spark),
        "display": leaderboard.display_table(spark).coalesce(1),
    }
    with new_version(
        spark, output_dir or new_scratch_path(spark, "leaderboard")
    ) as version_dir:
        return write_report(spark, tables, version_dir)["leaderboard"]


def equal_fold_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Sequence[tuple[int, int]] = EQUAL_SPLITS,
) -> DataFrame:
    """Run model selection on random, equal-sized folds for each (fold count, seed) pair.

    Writes one leaderboard for all ``splits``, omitting any split with fewer sales than folds.
    """
    if any(n_folds < 2 for n_folds, _ in splits):
        raise ValueError("Cross-validation needs at least two folds.")
    dataset = HousingDataset(spark, data_dir)
    sales_df = dataset.priced_sales()
    specs = dataset.ladder()
    n_sales = dataset.priced_sales(spread=False).count()

    def build_leaderboard(n_folds: int, seed: int) -> DataFrame:
        folds_df = folds.kfold_balanced(sales_df, SALE_KEY, n_folds, seed)
        leaderboard_df = select_model(
            folds_df, specs, PRICE, F.col("fold")
        ).leaderboard.table(spark)
        return leaderboard_df.where(F.lit(n_sales >= n_folds)).selectExpr(
            f"{n_folds:d} AS n_folds",
            f"{seed:d} AS seed",
            "model",
            "rung",
            f"{n_sales // n_folds}L AS min_fold_rows",
            f"{-(-n_sales // n_folds)}L AS max_fold_rows",
            *("cv_mae", "cv_rmse", "cv_adj_r2", "is_best", "is_selected"),
        )

    leaderboards = run_concurrently(
        spark, *(partial(build_leaderboard, *split) for split in splits)
    )
    output_dir = output_dir or new_scratch_path(spark, "equal-fold-leaderboard")
    return publish_table(reduce(DataFrame.union, leaderboards).coalesce(1), output_dir)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every model by month, training on an expanding window of earlier sales only."""
    dataset = HousingDataset(spark, data_dir)
    dated_df = dataset.priced_sales().where(
        "yr_sold IS NOT NULL AND mo_sold BETWEEN 1 AND 12"
    )
    month_index = F.expr("12L * yr_sold + mo_sold - 1")
    specs = [BASELINE, *dataset.ladder()]
    scores = validation.backtest(
        dated_df, specs, PRICE, month_index, MIN_BACKTEST_SALES
    )

    rows = []
    for score in scores:
        for result, baseline in zip(score.folds, scores[0].folds):
            year, month = divmod(result.fold, 12)
            metrics = (result.mae, result.rmse, result.mae < baseline.mae)
            rows.append(
                (
                    year,
                    month + 1,
                    score.spec.name,
                    result.n_train,
                    result.n_rows,
                    *metrics,
                )
            )
    schema = (
        "yr_sold int, mo_sold int, model string, n_train bigint, n_rows bigint, "
        "mae double, rmse double, beats_baseline boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def baseline_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check in one row that the best model beats the constant guess, as a gate before release."""
    return HousingDataset(spark, data_dir).selection().leaderboard.verdict(spark)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to one of five random folds. Assignments are stable as the table grows."""
    return folds.kfold_assign(
        HousingDataset(spark, data_dir).sales().select(SALE_KEY), SALE_KEY
    )


def kfold_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the priced sales into five random folds whose sizes differ by at most one."""
    keys_df = (
        HousingDataset(spark, data_dir).priced_sales(spread=False).select(SALE_KEY)
    )
    return folds.kfold_balanced(keys_df, SALE_KEY)


def fold_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the priced sales partitioned by fold, and summarize each train/validation split."""
    folds_df = folds.kfold_assign(
        HousingDataset(spark, data_dir).priced_sales(), SALE_KEY
    )
    stored_df = publish_table(
        folds_df, output_dir or new_scratch_path(spark, "folds"), ["fold"]
    )
    return folds.summarize_folds(stored_df, SALE_KEY, PRICE).withColumnRenamed(
        "total", "total_price"
    )


def fold_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the medians and levels that the full model learns when each fold is held out."""
    dataset = HousingDataset(spark, data_dir)
    return audit_folds(dataset.priced_sales(), dataset.spec(), sale_folds())


def cv_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the constant baseline that every model must beat."""
    return validation.baseline_by_fold(
        HousingDataset(spark, data_dir).sales(), PRICE, sale_folds()
    )


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for each model and fold."""
    dataset = HousingDataset(spark, data_dir)
    scores = validation.cross_validate(
        dataset.priced_sales(), dataset.ladder(), PRICE, sale_folds()
    )
    return validation.fold_table(spark, scores)


def cv_given_folds(
    spark: SparkSession, data_dir: str, fold: str = "yr_sold"
) -> DataFrame:
    """Cross-validate the candidate models on an existing fold column (sale year by default)."""
    dataset = HousingDataset(spark, data_dir)
    sales_df = dataset.priced_sales().dropna(subset=[fold])
    specs = dataset.ladder()
    with training_set(sales_df, specs, PRICE, F.col(fold)) as training:
        scores = validation.score_models(training, specs)
    return validation.score_table(spark, scores).selectExpr(
        "model",
        f"{len(training.summary.folds)} AS n_folds",
        "cv_mae",
        "cv_rmse",
        "cv_adj_r2",
    )


def repeated_cv(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = REPEAT_SEEDS
) -> DataFrame:
    """Repeat model selection with several fold seeds to check that the selection is stable."""
    dataset = HousingDataset(spark, data_dir)
    splits = [sale_folds(seed) for seed in seeds]
    selections = repeat_selection(
        dataset.priced_sales(), dataset.ladder(), PRICE, splits
    )
    leaderboards = [
        selection.leaderboard.table(spark).selectExpr(
            f"{seed:d} AS seed", "model", "cv_mae", "is_best", "is_selected"
        )
        for seed, selection in zip(seeds, selections)
    ]
    return reduce(DataFrame.union, leaderboards)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's out-of-fold prediction for every priced sale."""
    dataset = HousingDataset(spark, data_dir)
    scored_df = validation.cross_predict(
        dataset.priced_sales(), dataset.spec(), PRICE, sale_folds()
    )
    return scored_df.select(SALE_KEY, "fold", "actual", "prediction")


def grouped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics by neighborhood for the model with categorical features."""
    dataset = HousingDataset(spark, data_dir)
    spec = dataset.spec("M3")
    is_held_out = sale_folds() == VALIDATION_FOLD
    model = summarize(
        dataset.priced_sales().where(~is_held_out), [spec], PRICE
    ).try_fit(spec)

    holdout_df = dataset.priced_sales(spread=False).where(is_held_out)
    scored_df = fill_category(model.residuals(holdout_df), ["neighborhood"])
    return error_metrics(scored_df, len(model.coefficients), by=["neighborhood"])


def wide_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all fields known at listing, and compare training and validation error."""
    dataset = HousingDataset(spark, data_dir)
    spec = dataset.codebook().listing_fields()
    is_held_out = sale_folds() == VALIDATION_FOLD
    return validation.train_and_validate(
        dataset.priced_sales(), spec, PRICE, is_held_out
    )
