"""Tests for the pricing jobs against a brute-force model and a reference JSON parser."""

from __future__ import annotations

import pandas as pd

from plumbline.housing.candidates import NUMERIC_FEATURES
from plumbline.plans import pricing
from plumbline.sources.versions import read_published
from tests.support import brute_force
from tests.support.frames import assert_rows_equal


def test_final_model(spark, market_dir, board, final_fit, final_mae):
    expected = [
        (
            feature,
            board.selected,
            coefficient,
            final_fit.medians.get(feature),
            final_mae,
        )
        for feature, coefficient in final_fit.coefficients().items()
    ]
    assert_rows_equal(pricing.final_model(spark, market_dir), expected)


def test_top_coefficients(spark, market_dir, board, final_fit):
    ranked = sorted(
        zip(final_fit.features, final_fit.slopes), key=lambda item: -abs(item[1])
    )
    expected = [
        (
            feature,
            rank,
            slope,
            slope > 0,
            board.selected,
            final_fit.intercept,
            len(ranked[25:]),
        )
        for rank, (feature, slope) in enumerate(ranked[:25], start=1)
    ]
    assert_rows_equal(pricing.top_coefficients(spark, market_dir), expected)


def test_predict_listings(spark, market_dir, full_fit):
    listings = brute_force.with_terms(brute_force.read(market_dir, "listings"))
    expected = zip(listings["listing_id"], full_fit.predict(listings))
    assert_rows_equal(
        pricing.predict_listings(spark, market_dir), expected, abs_tol=1e-4
    )


def test_typical_house_quotes(spark, market_dir, sales, final_fit, final_mae):
    houses = []
    for neighborhood, group in sales.groupby(
        brute_force.to_categorical_array(sales["neighborhood"])
    ):
        modes = {
            field: pd.Series(brute_force.to_categorical_array(group[field]))
            .mode()
            .min()
            for field in ("ms_zoning", "kitchen_qual", "exter_qual")
        }
        medians = group[list(NUMERIC_FEATURES)].median()
        houses.append(
            {"neighborhood": neighborhood, "n_rows": len(group), **medians, **modes}
        )

    prices = final_fit.predict(brute_force.with_terms(pd.DataFrame(houses)))
    expected = [
        (*house.values(), price, price - final_mae, price + final_mae)
        for house, price in zip(houses, prices)
    ]
    assert_rows_equal(pricing.typical_house_quotes(spark, market_dir), expected)


def test_conform_records(spark, market_dir, tmp_path):
    result = pricing.conform_records(spark, market_dir, str(tmp_path))
    requests = brute_force.read(market_dir, "quote_requests").drop_duplicates(
        "request_id"
    )
    records = map(brute_force.json_object, requests["payload"])
    fields = [(name, dtype == "string") for name, dtype in result.dtypes[2:]]
    expected = [
        (
            request_id,
            record is not None,
            *(brute_force.extract_json_field(record, *field) for field in fields),
        )
        for request_id, record in zip(requests["request_id"], records)
    ]
    assert_rows_equal(result, expected, rel=0, abs_tol=0)
    assert len(read_published(spark, str(tmp_path)).columns) == 2 + 79


def test_quote_batch(spark, market_dir, final_fit, final_mae, tmp_path):
    requests = brute_force.read(market_dir, "quote_requests")
    expected = brute_force.compute_quotes(requests, final_fit, final_mae)
    assert_rows_equal(
        pricing.quote_batch(spark, market_dir, str(tmp_path)), expected, abs_tol=1e-4
    )

    malformed_requests = {
        (request_id, payload)
        for request_id, payload in zip(requests["request_id"], requests["payload"])
        if brute_force.json_object(payload) is None
    }
    assert_rows_equal(
        read_published(spark, str(tmp_path), "quarantine"), malformed_requests
    )
