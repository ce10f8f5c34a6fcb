"""Score JSON requests, returning a prediction and its range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from plumbline.functions import sql
from plumbline.regression.model import LinearModel
from plumbline.sources.json_records import conform_json

#: The response columns returned for each request.
QUOTE_COLUMNS = ("status", "prediction", "low", "high")


def quote_requests(
    requests_df: DataFrame, model: LinearModel, keep: Sequence[str]
) -> DataFrame:
    """Score each request's ``payload``, a JSON object with any of the model's fields.

    Only the model's input fields are parsed from the payload; the model derives its own terms.

    Returns:
        ``keep``, :data:`QUOTE_COLUMNS` and ``rejected_payload``. The ``status`` is ``quoted``, or
        ``rejected`` with a null prediction and range if the payload is not a single JSON object.
    """
    numeric_fields = {factor for term in model.spec.numeric for factor in term.factors}
    fields = [
        StructField(name, DoubleType() if name in numeric_fields else StringType())
        for name in model.spec.fields
    ]
    parsed_df = conform_json(requests_df, "payload", fields, keep=[*keep, "payload"])
    return model.predict_range(parsed_df).selectExpr(
        *sql.quote_identifiers(keep),
        "IF(is_valid, 'quoted', 'rejected') AS status",
        *(
            f"IF(is_valid, {column}, NULL) AS {column}"
            for column in ("prediction", "low", "high")
        ),
        "IF(is_valid, NULL, payload) AS rejected_payload",
    )
