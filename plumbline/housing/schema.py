"""Schemas for the sales table and its source feeds and exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import StructType

from plumbline.sources.csv import CsvLayout

SALE_KEY = "id"
LISTING_KEY = "listing_id"
PRICE = "sale_price"

#: The price unit used in charts. Scaled columns have a ``_k`` suffix.
THOUSAND = 1000

#: Fields that describe the transaction rather than the house, and so are unknown at listing.
CLOSING_FIELDS = ("mo_sold", "yr_sold", "sale_type", "sale_condition")

#: Ordering columns for a sale's messages. The message that sorts last is the current version.
VERSION_ORDER = ("recorded_at", "message_id")

#: Sale schema, in export column order: the key, 79 descriptive fields and the price.
SALE_COLUMNS = """
    id bigint, ms_sub_class int, ms_zoning string, lot_frontage double, lot_area bigint,
    street string, alley string, lot_shape string, land_contour string, utilities string,
    lot_config string, land_slope string, neighborhood string, condition1 string, condition2 string,
    bldg_type string, house_style string, overall_qual int, overall_cond int, year_built int,
    year_remod_add int, roof_style string, roof_matl string, exterior1st string, exterior2nd string,
    mas_vnr_type string, mas_vnr_area bigint, exter_qual string, exter_cond string,
    foundation string, bsmt_qual string, bsmt_cond string, bsmt_exposure string,
    bsmt_fin_type1 string, bsmt_fin_sf1 bigint, bsmt_fin_type2 string, bsmt_fin_sf2 bigint,
    bsmt_unf_sf bigint, total_bsmt_sf bigint, heating string, heating_qc string, central_air string,
    electrical string, first_flr_sf bigint, second_flr_sf bigint, low_qual_fin_sf bigint,
    gr_liv_area bigint, bsmt_full_bath bigint, bsmt_half_bath bigint, full_bath bigint,
    half_bath bigint, bedroom bigint, kitchen bigint, kitchen_qual string, tot_rms_abv_grd bigint,
    functional string, fireplaces bigint, fireplace_qu string, garage_type string,
    garage_yr_blt int, garage_finish string, garage_cars bigint, garage_area bigint,
    garage_qual string, garage_cond string, paved_drive string, wood_deck_sf bigint,
    open_porch_sf bigint, enclosed_porch bigint, three_ssn_porch bigint, screen_porch bigint,
    pool_area bigint, pool_qc string, fence string, misc_feature string, misc_val bigint,
    mo_sold int, yr_sold int, sale_type string, sale_condition string, sale_price double
"""

#: Schema for the feed of new sales and corrections. Each message contains a full sale record.
FEED_COLUMNS = f"message_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, {SALE_COLUMNS}"

#: Price request schema. The payload should be a JSON object with a subset of the sale fields.
REQUEST_COLUMNS = "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, payload string"


def sale_schema() -> StructType:
    """Parse :data:`SALE_COLUMNS` into a ``StructType``."""
    return StructType.fromDDL(SALE_COLUMNS)


def export_layout(codes: Mapping[str, Sequence[str]] | None = None) -> CsvLayout:
    """Return the CSV export layout. ``codes``, such as ``NA`` for "none", are not read as null."""
    return CsvLayout(sale_schema(), required=[SALE_KEY], codes=codes or {})
