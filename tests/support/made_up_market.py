"""Generate a small synthetic housing dataset that covers edge cases for the tests.

The data is skewed, with a third of the sales in one neighborhood. It includes nulls in every field,
NaN and infinite values, IDs that exceed double precision, a constant column, an all-null column,
areas that sum to their totals (collinear columns), and categorical levels that are empty, unique,
or contain quotes and other special characters.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.housing.candidates import (
    DEFAULT_MODEL_SPECS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
)
from plumbline.housing.schema import (
    CLOSING_FIELDS,
    FEED_COLUMNS,
    REQUEST_COLUMNS,
    SALE_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# The last two sort differently in UTF-8 and in UTF-16.
_NEIGHBORHOODS = [
    "Highquill",
    "highquill",
    "Missing",
    'O\'Hara, "Old" \\ `Town` ${env:HOME}',
    " two\nlines ",
    "Ａ wide",
    "\U0001f3e1 lane",
]
_GRADES = ["Weak", "Std", "Fine", "Prime"]
_BASE_TIMESTAMP = datetime(2024, 1, 1)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema_ddl.split(","))
    )


def write_parquet(path: Path, schema_ddl: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing keys with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(schema_ddl)), path)


def write_market_tables(data_dir: Path, sales: list[dict] | None = None) -> str:
    """Write all input tables for the jobs. ``sales`` overrides the default synthetic sales."""
    rng = np.random.default_rng(7)
    default_sales = generate_sales(rng, 700)
    listing_schema = ", ".join(
        ["listing_id bigint"]
        + [f"{name} double" for name in NUMERIC_FEATURES]
        + [f"{name} string" for name in (*CATEGORICAL_FEATURES, "remarks")]
    )
    tables = {
        "home_sales": (SALE_COLUMNS, default_sales if sales is None else sales),
        "listings": (listing_schema, _generate_listings(rng)),
        "sale_feed": (FEED_COLUMNS, _generate_change_feed(rng, default_sales)),
        "quote_requests": (REQUEST_COLUMNS, _generate_requests(rng)),
        **_settings(),
        **_generate_commerce_tables(rng),
    }
    for name, (schema_ddl, rows) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", schema_ddl, rows)
    return str(data_dir)


def generate_sales(rng: np.random.Generator, n_rows: int) -> list[dict]:
    """Generate sales, with most edge cases in the first rows. ``n_rows`` must be at least 12."""
    sales = [_generate_sale(rng, 3 * i + 1) for i in range(n_rows)]
    edge_cases = [
        {"sale_price": math.nan, "neighborhood": "Never priced"},
        {"sale_price": math.inf},
        {"sale_price": -math.inf},
        {"sale_price": 0.0},
        {"sale_price": 1.0, "lot_frontage": math.inf},
        {"id": -5, "lot_frontage": math.nan},
        {"id": 2**62 + 1, "ms_zoning": "", "sale_price": 123456.78},
        {"id": 2**62 + 2, "lot_area": 900_000},
        {"misc_feature": "long " * 600, "overall_qual": 0},
        {"mo_sold": 13, "yr_sold": 1900, "sale_price": 150000.0},
    ]
    for sale, overrides in zip(sales, edge_cases):
        sale.update(overrides)
    sales[-1] = {"id": sales[-1]["id"], "sale_price": 99000.0}
    sales[-2] = sales[-3] | {"id": sales[-2]["id"]}
    return sales


def _generate_sale(rng: np.random.Generator, sale_id: int) -> dict:
    def randint(low: int, high: int) -> int:
        return int(rng.integers(low, high + 1))

    sale = {
        field.name: "ab"[randint(0, 1)] if field.type == pa.string() else randint(0, 30)
        for field in arrow_schema(SALE_COLUMNS)
    }
    neighborhood_index = randint(-3, len(_NEIGHBORHOODS) - 1)
    sale |= {
        "neighborhood": (
            "Marrowfen"
            if neighborhood_index < 0
            else _NEIGHBORHOODS[neighborhood_index]
        ),
        "ms_zoning": ["R-1", "R-2", "B (shop)"][randint(0, 2)],
        "kitchen_qual": _GRADES[randint(0, 3)],
        "exter_qual": _GRADES[randint(1, 3)],
        "ms_sub_class": [8, 11, 111][randint(0, 2)],
        "overall_qual": randint(2, 10),
        "overall_cond": randint(3, 9),
        "year_built": 1950 + 5 * randint(0, 14),
        "lot_area": randint(2000, 20000),
        "lot_frontage": randint(40, 200) / 2,
        "garage_cars": randint(0, 3),
        "full_bath": randint(1, 3),
        "tot_rms_abv_grd": randint(4, 10),
        "first_flr_sf": randint(600, 1800),
        "second_flr_sf": randint(0, 900),
        "bsmt_fin_sf1": randint(0, 900),
        "bsmt_unf_sf": randint(0, 700),
        "mo_sold": randint(1, 12),
        "yr_sold": randint(2021, 2023),
        "kitchen": 1,
        "pool_area": None,
    }
    sale["gr_liv_area"] = (
        sale["first_flr_sf"] + sale["second_flr_sf"] + sale["low_qual_fin_sf"]
    )
    sale["total_bsmt_sf"] = (
        sale["bsmt_fin_sf1"] + sale["bsmt_fin_sf2"] + sale["bsmt_unf_sf"]
    )
    base_price = (
        9 * sale["overall_qual"] * sale["gr_liv_area"]
        + 30 * sale["total_bsmt_sf"]
        + 25 * (sale["year_built"] - 1975) ** 2
        + 6000 * max(neighborhood_index, -1)
        + 9000 * _GRADES.index(sale["kitchen_qual"])
        + 40000
    )
    sale["sale_price"] = float(round(base_price * rng.lognormal(0, 0.06), -2))
    sale_with_nulls = {
        name: None if rng.random() < 0.02 else value for name, value in sale.items()
    }
    return sale_with_nulls | {"id": sale_id}


def _generate_listings(rng: np.random.Generator) -> list[dict]:
    edge_cases = [
        {"gr_liv_area": math.nan, "neighborhood": "Highquill"},
        {"lot_area": math.inf, "neighborhood": "Never priced"},
        {"lot_area": 1e200, "ms_zoning": "unheard of"},
        {"gr_liv_area": -math.inf, "ms_zoning": "unheard of"},
        {"lot_area": 0.25, "ms_zoning": ""},
        dict.fromkeys([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]),
    ]
    return [
        _generate_sale(rng, i) | overrides | {"listing_id": i, "remarks": "sunny " * i}
        for i, overrides in enumerate(edge_cases + [{}] * 50)
    ]


def _generate_change_feed(rng: np.random.Generator, sales: list[dict]) -> list[dict]:
    """Generate updates and inserts. A third share one sale ID, and some tie on ``recorded_at``."""
    sale_ids = (
        [sale["id"] for sale in sales[:40]]
        + list(range(5000, 5040))
        + [sales[20]["id"]] * 40
    )
    messages = []
    for message_id in range(240):
        recorded_at = _BASE_TIMESTAMP + timedelta(days=20 * int(rng.integers(0, 6)))
        metadata = {
            "message_id": message_id,
            "recorded_at": recorded_at,
            "received_at": recorded_at + timedelta(days=int(rng.integers(0, 45))),
        }
        messages.append(
            _generate_sale(rng, sale_ids[rng.integers(len(sale_ids))]) | metadata
        )
    messages[0] |= {"id": 6000, "neighborhood": " A new first level", "sale_price": 2e5}
    messages[1] |= {"id": 6001, "sale_price": math.nan, "lot_frontage": math.inf}
    return messages + messages[::7]


def _generate_requests(rng: np.random.Generator) -> list[dict]:
    fields = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "fireplaces", "house_style"]
    houses = [_generate_sale(rng, 0) for _ in range(40)]
    payloads = [json.dumps({name: house[name] for name in fields}) for house in houses]
    # These payloads are deliberately malformed or mistyped.
    payloads += [
        None,
        "",
        "{}",
        "null",
        "[]",
        '[{"overall_qual": 5}]',
        '{"overall_qual": 5',
        '{"overall_qual": 5} and more',
        '{"gr_liv_area": "1250", "garage_cars": true, "ms_zoning": 1, "full_bath": [1]}',
        '{"gr_liv_area": 1.5e3, "gr_liv_area_sq": 7, "Overall_Qual": 9, "ms_zoning": "R\\u002d2"}',
    ]
    requests = [
        {
            "request_id": i,
            "received_at": _BASE_TIMESTAMP + timedelta(days=5 * i),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return requests + requests[::3] + [requests[1]] * 30


def _settings() -> dict[str, tuple[str, list[dict]]]:
    allowed_codes = {
        "neighborhood": ["Marrowfen", "Highquill", _NEIGHBORHOODS[3]],
        "ms_sub_class": ["8", "11"],
        "overall_qual": [str(rating) for rating in range(1, 11)],
        "ms_zoning": ["R-1", "R-2", "B (shop)"],
        "misc_feature": ["a", "b", "NA"],
    }
    codebook = [
        {
            "field": field.name,
            "kind": "categorical" if is_categorical else "numeric",
            "known_at_listing": field.name not in CLOSING_FIELDS,
            "codes": allowed_codes.get(field.name, []),
        }
        for field in list(arrow_schema(SALE_COLUMNS))[1:-1]
        for is_categorical in [
            field.type == pa.string() or field.name == "ms_sub_class"
        ]
    ]
    model_specs = [
        {
            "model": spec.name,
            "rung": spec.rung,
            "numeric_terms": [term.name for term in spec.numeric],
            "categorical_terms": spec.categorical,
        }
        for spec in reversed(DEFAULT_MODEL_SPECS)
    ]
    return {
        "codebook": (
            "field string, kind string, known_at_listing boolean, codes array<string>",
            codebook,
        ),
        "model_specs": (
            "model string, rung int, numeric_terms array<string>, categorical_terms array<string>",
            model_specs,
        ),
    }


def _generate_commerce_tables(
    rng: np.random.Generator,
) -> dict[str, tuple[str, list[dict]]]:
    """Generate order and event tables with nulls, NaN, orphan keys and one hot customer key."""

    def generate_table(
        schema_ddl: str, n_rows: int, *column_choices: list
    ) -> tuple[str, list[dict]]:
        key_col, *value_cols = arrow_schema(schema_ddl).names
        rows = [{key_col: i} for i in range(n_rows)]
        for name, choices in zip(value_cols, column_choices, strict=True):
            for row in rows:
                is_null = rng.random() < 0.02
                row[name] = None if is_null else choices[rng.integers(len(choices))]
        return schema_ddl, rows

    amounts = [*rng.uniform(1, 900, 200).round(2), math.nan]
    rates = [0.0, 0.02, 0.05, 0.08, 0.1] * 8 + [math.nan]
    line_item_schema, line_items = generate_table(
        "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, "
        "l_tax double, l_returnflag string",
        1600,
        *(amounts, amounts, rates, rates, ["R", "A", "N"]),
    )
    for line_item in line_items:
        line_item["l_orderkey"] = int(rng.integers(20, 420))
    return {
        "lineitem": (line_item_schema, line_items + line_items[:20]),
        "orders": generate_table(
            "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
            "o_orderdate timestamp_ntz, o_orderpriority string",
            400,
            [*range(44), *[3] * 22],
            ["F", "O"],
            amounts,
            [datetime(year, 12, 31, 23) for year in range(1995, 2001)],
            ["high", "low"],
        ),
        "customer": generate_table(
            "c_custkey bigint, c_nationkey int, c_acctbal double, c_mktsegment string",
            40,
            *([5, 6, 7, 7, 8, 99], amounts, ["cars", "homes"]),
        ),
        "nation": (
            "n_nationkey int, n_name string",
            [{"n_nationkey": key, "n_name": f"NATION_{key}"} for key in range(10)],
        ),
        "events": generate_table(
            "event_id bigint, event_type string, value double",
            300,
            *(["view", "view", "click", "Missing", ""], [*amounts, math.inf]),
        ),
    }
