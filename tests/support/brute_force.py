"""Naive pandas and NumPy reference implementations that share no numerical code with the library.

Every model builds the full design matrix and solves it by singular value decomposition.
Cross-validation refits the model from scratch for each fold.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

PRODUCT_TERMS = {
    "gr_liv_area_sq": ("gr_liv_area", "gr_liv_area"),
    "year_built_sq": ("year_built", "year_built"),
    "lot_area_sq": ("lot_area", "lot_area"),
    "qual_x_area": ("overall_qual", "gr_liv_area"),
    "year_x_cond": ("year_built", "overall_cond"),
    "premium_x_area": ("premium_flag", "gr_liv_area"),
    "cars_x_qual": ("garage_cars", "overall_qual"),
    "bath_x_area": ("full_bath", "gr_liv_area"),
}


class Spec(NamedTuple):
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    crosses: Sequence[tuple[str, str]] = ()

    def plus(self, other: Spec) -> Spec:
        return Spec(*([*left, *right] for left, right in zip(self, other)))

    def without(self, term: str) -> Spec:
        return Spec(
            *([existing for existing in terms if existing != term] for terms in self)
        )


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def with_terms(df: pd.DataFrame) -> pd.DataFrame:
    df = df.assign(premium_flag=(df["neighborhood"] == "Highquill").astype(float))
    return df.assign(
        **{
            name: df[a].astype(float) * df[b].astype(float)
            for name, (a, b) in PRODUCT_TERMS.items()
        }
    )


def prepare_priced_sales(sales: pd.DataFrame) -> pd.DataFrame:
    """Filter to sales with a finite price, then add derived terms and fold assignments."""
    priced_df = sales[np.isfinite(sales["sale_price"].astype(float))].reset_index(
        drop=True
    )
    return with_terms(priced_df).assign(fold=assign_folds(priced_df["id"]))


def assign_folds(keys: Sequence[int], seed: int = 42) -> list[int]:
    return [
        int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 5
        for key in keys
    ]


def ladder(data_dir: str) -> dict[str, Spec]:
    specs = read(data_dir, "model_specs").sort_values("rung").itertuples()
    return {
        row.model: Spec(list(row.numeric_terms), list(row.categorical_terms))
        for row in specs
    }


def listing_fields(data_dir: str) -> dict[str, Spec]:
    codebook_rows = read(data_dir, "codebook").query("known_at_listing").itertuples()
    return {
        row.field: Spec([row.field]) if row.kind == "numeric" else Spec([], [row.field])
        for row in codebook_rows
    }


def to_categorical_array(column: pd.Series) -> np.ndarray:
    if column.dtype != object:
        column = column.astype("Int64").astype("string")
    return np.where(column.isna(), "Missing", column.to_numpy(dtype=object))


def to_numeric_array(column: pd.Series) -> np.ndarray:
    values = column.to_numpy(dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def compute_summary_stats(values: pd.Series) -> tuple:
    """Return the count, mean, sample standard deviation, min and max of the non-null values."""
    stddev = values.std() if values.count() > 1 else None
    return values.count(), values.mean(), stddev, values.min(), values.max()


def solve_least_norm(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, int]:
    """Return the intercept, minimum-norm slopes and rank, scaling columns only to find the rank."""
    non_constant = x.min(axis=0) < x.max(axis=0)
    centered = (x - x.mean(axis=0))[:, non_constant]
    scale = np.linalg.norm(centered, axis=0)
    u, s, vt = np.linalg.svd(centered / scale, full_matrices=len(x) < len(scale))
    rank = int((s > 1e-9).sum())

    solution = vt[:rank].T @ (u[:, :rank].T @ (y - y.mean()) / s[:rank]) / scale
    null_space = (
        vt[rank:].T
        * (np.linalg.norm(vt[rank:], axis=0) > 1e-9)[:, None]
        / scale[:, None]
    )
    slopes = np.zeros(x.shape[1])
    slopes[non_constant] = (
        solution - null_space @ np.linalg.lstsq(null_space, solution)[0]
    )
    return float(y.mean() - x.mean(axis=0) @ slopes), slopes, rank


class ReferenceModel:
    """A least-squares model with median imputation and dummy encoding, fitted on ``df``."""

    def __init__(
        self, df: pd.DataFrame, spec: Spec, target: str = "sale_price"
    ) -> None:
        self.spec = spec
        columns = {term: to_numeric_array(df[term]) for term in spec.numeric}
        self.medians = {
            term: float(np.nanmedian(x))
            for term, x in columns.items()
            if not np.isnan(x).all()
        }
        self.levels = {
            field: sorted(set(to_categorical_array(df[field])), key=str.encode)
            for field in spec.categorical
        }
        design = self.design(df)
        y = df[target].to_numpy(dtype=float)
        self.features = list(design.columns)
        self.intercept, self.slopes, self.rank = solve_least_norm(design.to_numpy(), y)
        if not any(spec):
            self.intercept = float(np.median(y))

    def design(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {
            term: np.nan_to_num(to_numeric_array(df[term]), nan=median)
            for term, median in self.medians.items()
        }
        for field, levels in self.levels.items():
            codes = pd.Index(levels).get_indexer(to_categorical_array(df[field]))
            columns |= {
                f"{field}_{level}": codes == i for i, level in enumerate(levels) if i
            }
        for field, term in self.spec.crosses:
            for level in self.levels[field][1:]:
                columns[f"{field}_{level}_x_{term}"] = (
                    columns[f"{field}_{level}"] * columns[term]
                )
        return pd.DataFrame(columns, index=df.index, dtype=float)

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.design(df).to_numpy() @ self.slopes

    def coefficients(self) -> dict[str, float]:
        return {
            "(intercept)": self.intercept,
            **dict(zip(self.features, self.slopes.tolist())),
        }


class ErrorMetrics(NamedTuple):
    mae: float
    rmse: float
    r2: float
    adj_r2: float | None


def compute_error_metrics(
    actual: Sequence[float], predicted: np.ndarray, n_features: int
) -> ErrorMetrics:
    actual = np.asarray(actual)
    residuals, n = actual - predicted, len(actual)
    r2 = (
        1 - np.mean(residuals**2) / actual.var() if actual.min() < actual.max() else 0.0
    )
    adj_r2 = (
        1 - (1 - r2) * (n - 1) / (n - n_features - 1) if n > n_features + 1 else None
    )
    return ErrorMetrics(
        np.abs(residuals).mean(), np.sqrt(np.mean(residuals**2)), r2, adj_r2
    )


def fit_fold_models(
    df: pd.DataFrame, spec: Spec, target: str = "sale_price"
) -> dict[int, ReferenceModel]:
    df = df[[*spec.numeric, *spec.categorical, target, "fold"]]
    folds = sorted(set(df["fold"]))
    return {
        fold: ReferenceModel(df[df["fold"] != fold], spec, target) for fold in folds
    }


def held_out(df: pd.DataFrame, spec: Spec) -> np.ndarray:
    """Return the out-of-fold price prediction for each row."""
    predictions = np.zeros(len(df))
    features_df = df[[*spec.numeric, *spec.categorical]]
    for fold, model in fit_fold_models(df, spec).items():
        predictions[df["fold"] == fold] = model.predict(features_df[df["fold"] == fold])
    return predictions


def cv_mae(df: pd.DataFrame, spec: Spec) -> float:
    abs_errors = (df["sale_price"] - held_out(df, spec)).abs()
    return float(abs_errors.groupby(df["fold"]).mean().mean())


class ReferenceLeaderboard(NamedTuple):
    """CV MAE, RMSE and adjusted R-squared per model, with the best and selected model names."""

    scores: dict[str, tuple[float, float, float | None]]
    best: str
    selected: str


def leaderboard(
    df: pd.DataFrame, specs: dict[str, Spec], target: str = "sale_price"
) -> ReferenceLeaderboard:
    scores = {}
    for name, spec in {"M0": Spec(), **specs}.items():
        fold_metrics = []
        for fold, model in fit_fold_models(df, spec, target).items():
            test_df = df[df["fold"] == fold]
            train_df = df[df["fold"] != fold]
            metrics = compute_error_metrics(
                test_df[target], model.predict(test_df), len(model.features)
            )
            if name == "M0":
                rmse = compute_error_metrics(
                    test_df[target], train_df[target].mean(), 0
                ).rmse
                metrics = metrics._replace(rmse=rmse, adj_r2=0.0)
            fold_metrics.append((metrics.mae, metrics.rmse, metrics.adj_r2))
        scores[name] = tuple(
            None if None in values else np.mean(values) for values in zip(*fold_metrics)
        )

    best = min(scores, key=lambda name: scores[name][0])
    near_best = [name for name in specs if scores[name][0] <= 1.01 * scores[best][0]]
    return ReferenceLeaderboard(scores, best, "M0" if best == "M0" else near_best[0])


def get_latest_records(feed: pd.DataFrame) -> pd.DataFrame:
    return feed.sort_values(["recorded_at", "message_id"]).drop_duplicates(
        "id", keep="last"
    )


def json_object(payload: str | None) -> dict | None:
    try:
        record = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return record if isinstance(record, dict) else None


def extract_json_field(
    record: dict | None, key: str, is_string: bool
) -> str | float | None:
    value = (record or {}).get(key)
    if is_string:
        return value if isinstance(value, str) else None
    return float(value) if type(value) in (int, float) else None


def compute_quotes(
    requests: pd.DataFrame, model: ReferenceModel, margin: float
) -> list[tuple]:
    """Return ``(request_id, status, prediction, low, high)`` for each distinct request."""
    requests = requests.drop_duplicates("request_id")
    records = [json_object(payload) for payload in requests["payload"]]
    string_fields = {"neighborhood", *model.spec.categorical}
    fields = {
        *string_fields,
        *model.spec.numeric,
        *(name for pair in PRODUCT_TERMS.values() for name in pair),
    }
    features_df = pd.DataFrame(
        [
            {
                name: extract_json_field(record, name, name in string_fields)
                for name in fields
            }
            for record in records
        ]
    )
    prices = model.predict(with_terms(features_df))
    return [
        (
            (request_id, "rejected", None, None, None)
            if record is None
            else (request_id, "quoted", price, price - margin, price + margin)
        )
        for request_id, record, price in zip(requests["request_id"], records, prices)
    ]
