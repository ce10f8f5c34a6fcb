"""The whole fit as one stage of a ``pyspark.ml`` pipeline."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from plumbline.regression.fitting import fit_model
from plumbline.regression.model import LinearModel
from plumbline.regression.spec import ModelSpec
from plumbline.sources.models import model_from_json, model_to_json


class RegressionModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Scores raw rows. It is saved and loaded like any other fitted stage."""

    document = Param(
        Params._dummy(), "document", "the fitted model as JSON", TypeConverters.toString
    )

    @property
    def linear_model(self) -> LinearModel:
        """The medians, levels and coefficients."""
        return model_from_json(self.getOrDefault(self.document))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.linear_model.predict(dataset, self.getPredictionCol())


class Regression(Estimator, HasLabelCol, HasPredictionCol):
    """Derives terms, fills gaps, encodes categories and fits least squares, on raw columns.

    It stands in for ``Imputer``, ``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler`` and
    ``LinearRegression``. Unlike those it uses exact medians, scores an unseen level as the dropped
    one, and stays accurate on unscaled squares and collinear features.
    """

    def __init__(
        self, spec: ModelSpec, label: str, prediction: str = "prediction"
    ) -> None:
        super().__init__()
        self.spec = spec
        self._set(labelCol=label, predictionCol=prediction)

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        fitted = fit_model(dataset, self.spec, self.getLabelCol())
        model = RegressionModel()
        model.set(model.document, model_to_json(fitted))
        model.set(model.predictionCol, self.getPredictionCol())
        return model
