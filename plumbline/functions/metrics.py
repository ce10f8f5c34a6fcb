"""Regression evaluation metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.statistics import is_non_constant


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination (R-squared) relative to the group mean.

    The result is 0 if the actual values are constant, and negative if the mean predicts better.
    """
    score = 1 - F.try_divide(_mean_squared_error(actual, predicted), F.var_pop(actual))
    return F.when(is_non_constant(actual), score).when(F.count(actual) > 0, 0.0)


def adjusted_r2(actual: Column, predicted: Column, n_features: int) -> Column:
    """Compute :func:`r2` adjusted for feature count; null if no degrees of freedom remain."""
    n = F.count(actual)
    dof = n - n_features - 1
    return F.when(dof > 0, 1 - (1 - r2(actual, predicted)) * F.try_divide(n - 1, dof))


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return F.avg(error * error)
