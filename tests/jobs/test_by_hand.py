"""Check small jobs against hand-computed results on a dataset of six sales."""

from __future__ import annotations

import math

import pytest

from plumbline.housing.candidates import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from plumbline.plans import exports, features, pricing, profiling, relationships
from tests.support.exports import sanitize_for_csv, write_export
from tests.support.frames import assert_rows_equal
from tests.support.made_up_market import write_market_tables, write_parquet

FIELDS = (
    "id",
    "neighborhood",
    "kitchen_qual",
    "overall_qual",
    "lot_area",
    "sale_price",
)
SALES = [
    (9, "Marrowfen", "Std", 1, 300, 1000.0),
    (2, "marrowfen", None, 2, 100, 2000.0),
    (7, None, "Std", 3, 200, 3000.0),
    (4, "Marrowfen", "NA", None, None, 4000.0),
    (5, "Never priced", "Missing", 50, 9000, math.nan),
    (1, "Marrowfen", "Std", 60, 1, None),
]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("small")
    write_market_tables(data_dir, [dict(zip(FIELDS, sale)) for sale in SALES])

    numeric_columns = (f"{name} double" for name in NUMERIC_FEATURES)
    columns = [
        "listing_id bigint",
        *numeric_columns,
        *(f"{name} string" for name in CATEGORICAL_FEATURES),
    ]
    listings = [
        {
            "listing_id": 1,
            "neighborhood": "Marrowfen",
            "overall_qual": 3.0,
            "lot_area": 99.0,
        },
        {
            "listing_id": 2,
            "neighborhood": "marrowfen",
            "overall_qual": 3.5,
            "lot_area": math.inf,
        },
        {"listing_id": 3, "neighborhood": None},
        {"listing_id": 4, "neighborhood": "Never priced"},
        {"listing_id": 5, "neighborhood": "Never priced"},
    ]
    write_parquet(data_dir / "listings.parquet", ", ".join(columns), listings)

    codebook = [
        {"field": "neighborhood", "kind": "categorical", "codes": ["Marrowfen"]},
        {"field": "kitchen_qual", "kind": "categorical", "codes": ["Std", "NA"]},
        {"field": "overall_qual", "kind": "numeric", "codes": ["1", "2", "3", "50"]},
        {"field": "lot_area", "kind": "numeric", "codes": []},
        {"field": "full_bath", "kind": "numeric", "codes": []},
    ]
    write_parquet(
        data_dir / "codebook.parquet",
        "field string, kind string, known_at_listing boolean, codes array<string>",
        [entry | {"known_at_listing": True} for entry in codebook],
    )
    return str(data_dir)


def test_one_hot(spark, small_dir):
    encoded_df = features.one_hot(spark, small_dir).where("field = 'neighborhood'")
    assert_rows_equal(
        encoded_df.select("listing_id", "dummy", "dummy_no", "n_dummies"),
        [
            (2, "neighborhood_marrowfen", 1, 2),
            (3, "neighborhood_Missing", 0, 2),
            *((key, None, None, 2) for key in (1, 4, 5)),
        ],
    )


def test_unseen_levels(spark, small_dir):
    expected = [("neighborhood", "Never priced", 2, 4, "Marrowfen")]
    assert_rows_equal(features.unseen_levels(spark, small_dir), expected)


def test_codebook_check(spark, small_dir):
    assert_rows_equal(
        profiling.codebook_check(spark, small_dir),
        [
            ("neighborhood", "marrowfen", 1, 2),
            ("neighborhood", "Never priced", 1, 5),
            ("kitchen_qual", "Missing", 1, 5),
            ("overall_qual", "60", 1, 1),
        ],
    )


def test_feature_catalog(spark, small_dir):
    catalog_df = features.feature_catalog(spark, small_dir).where("model = 'M3'")
    dummies = "neighborhood_Missing neighborhood_marrowfen kitchen_qual_NA kitchen_qual_Std".split()
    expected = enumerate(["overall_qual", "lot_area", *dummies])
    assert_rows_equal(catalog_df.select("slot", "feature"), expected)


def test_fill_category(spark, small_dir):
    expected = [
        (key, neighborhood or "Missing", quality or "Missing")
        for key, neighborhood, quality, *_ in SALES
    ]
    assert_rows_equal(features.fill_category(spark, small_dir), expected)


def test_preview(spark, small_dir):
    expected = [(1, None), (2, 2000.0), (4, 4000.0), (5, None), (7, 3000.0)]
    assert_rows_equal(
        profiling.preview(spark, small_dir).select("id", "sale_price"), expected
    )


def test_complete_pairs(spark, small_dir):
    quality_rows = [(9, "overall_qual", 1.0, 1.0), (2, "overall_qual", 2.0, 2.0)]
    lot_rows = [
        (9, "lot_area", 300.0, 1.0),
        (2, "lot_area", 100.0, 2.0),
        (7, "lot_area", 200.0, 3.0),
    ]
    expected = [*quality_rows, (7, "overall_qual", 3.0, 3.0), *lot_rows]
    assert_rows_equal(relationships.complete_pairs(spark, small_dir), expected)


def test_filter_level(spark, small_dir):
    neighborhood_rows = [
        ("Marrowfen", 9, 1000.0),
        ("Marrowfen", 4, 4000.0),
        ("Marrowfen", 1, None),
    ]
    expected = [*neighborhood_rows, ("Missing", 2, 2000.0), ("Missing", 5, None)]
    assert_rows_equal(
        relationships.filter_level(spark, small_dir).drop("field"), expected
    )


def test_extrapolated_listings(spark, small_dir):
    expected = [(1, "lot_area", 99.0, 100.0, 300.0), (2, "overall_qual", 3.5, 1.0, 3.0)]
    assert_rows_equal(pricing.extrapolated_listings(spark, small_dir), expected)


def test_pearson_corr(spark, small_dir):
    expected = [
        ("overall_qual", 3, 1.0, 1),
        ("lot_area", 3, -0.5, 2),
        ("full_bath", 0, None, 3),
    ]
    assert_rows_equal(relationships.pearson_corr(spark, small_dir), expected)


def test_export_level_counts_keep_null_markers_only_if_in_codebook(
    spark, small_dir, tmp_path
):
    write_export(
        tmp_path / "a.csv",
        sanitize_for_csv([dict(zip(FIELDS, sale)) for sale in SALES]),
    )
    neighborhood_counts = {
        "Marrowfen": 3,
        "marrowfen": 1,
        "Never priced": 1,
        "Missing": 1,
    }
    quality_counts = {"Std": 3, "NA": 2, "Missing": 1}
    assert_rows_equal(
        exports.export_level_counts(spark, str(tmp_path), small_dir),
        [
            *(
                ("neighborhood", *level_count)
                for level_count in neighborhood_counts.items()
            ),
            *(("kitchen_qual", *level_count) for level_count in quality_counts.items()),
        ],
    )
