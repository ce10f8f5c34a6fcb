-- The main fields of the listing-time training view.
SELECT id, ms_zoning,
    CASE WHEN isfinite(lot_frontage) THEN lot_frontage END AS lot_frontage,
    lot_area, neighborhood, overall_qual, overall_cond, year_built, exter_qual, total_bsmt_sf,
    gr_liv_area, full_bath, kitchen_qual, tot_rms_abv_grd, garage_cars,
    CASE WHEN isfinite(sale_price) THEN sale_price END AS sale_price
FROM home_sales
