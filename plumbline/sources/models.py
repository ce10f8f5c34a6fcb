"""Persist a model as a single JSON document that supports scoring without the training data."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from plumbline.functions.terms import Term
from plumbline.regression.design import NoTrainingRowsError
from plumbline.regression.encoding import Encoder
from plumbline.regression.model import LinearModel
from plumbline.regression.spec import ModelSpec
from plumbline.sources import storage
from plumbline.sources.versions import get_current_version_path, new_version

FORMAT_VERSION = 1

_FILE_NAME = "model.json"


def save_model(spark: SparkSession, model: LinearModel, root: str) -> None:
    """Publish ``model`` under ``root``. The previous version stays current until the commit."""
    with new_version(spark, root) as version_dir:
        write_model(spark, model, version_dir)


def load_model(spark: SparkSession, root: str) -> LinearModel:
    """Load the current model version from ``root``."""
    return model_from_json(
        storage.read_text(
            spark, f"{get_current_version_path(spark, root)}/{_FILE_NAME}"
        )
    )


def write_model(spark: SparkSession, model: LinearModel, version_dir: str) -> None:
    """Write ``model`` into an uncommitted version, at the path :func:`load_model` expects."""
    if not model.n_rows:
        raise NoTrainingRowsError(
            "A model without training rows must not replace a saved one."
        )
    storage.write_text(spark, f"{version_dir}/{_FILE_NAME}", model_to_json(model))


def model_to_json(model: LinearModel) -> str:
    """Serialize the model's terms, medians, levels, coefficients and error at full precision."""
    return json.dumps({"format_version": FORMAT_VERSION, **asdict(model)}, indent=2)


def model_from_json(document: str) -> LinearModel:
    """Deserialize a model from the output of :func:`model_to_json`."""
    model = json.loads(document)
    if (version := model.pop("format_version", None)) != FORMAT_VERSION:
        raise ValueError(f"Cannot read a model saved in format {version}.")

    encoder = model["encoder"]
    spec = encoder["spec"]
    spec["numeric"] = [
        Term(**term | {"factors": tuple(term["factors"])}) for term in spec["numeric"]
    ]
    model["encoder"] = Encoder(ModelSpec(**spec), encoder["medians"], encoder["levels"])
    model["coefficients"] = tuple(model["coefficients"])
    return LinearModel(**model)
