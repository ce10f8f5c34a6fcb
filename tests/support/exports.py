"""Helpers for writing synthetic sales as CSV exports."""

from __future__ import annotations

import csv
import math
from pathlib import Path

from plumbline.housing.schema import SALE_COLUMNS
from tests.support.made_up_market import arrow_schema

EXPORT_COLUMNS = arrow_schema(SALE_COLUMNS).names


def sanitize_for_csv(sales: list[dict]) -> list[dict]:
    """Replace newlines, empty strings and non-finite numbers, which single-line CSV cannot hold."""

    def sanitize_value(value):
        if isinstance(value, str):
            return value.replace("\n", " ") or None
        return value if value is None or math.isfinite(value) else None

    return [
        {name: sanitize_value(sale.get(name)) for name in EXPORT_COLUMNS}
        for sale in sales
    ]


def write_export(path: Path, sales: list[dict], extra_lines: str = "") -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(name.title() for name in EXPORT_COLUMNS)
        for sale in sales:
            writer.writerow("NA" if value is None else value for value in sale.values())
        file.write(extra_lines)
