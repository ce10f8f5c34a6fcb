-- Every sale's squares, interactions and premium flag.
SELECT id,
    CAST(gr_liv_area AS DOUBLE) * gr_liv_area AS gr_liv_area_sq,
    CAST(year_built AS DOUBLE) * year_built AS year_built_sq,
    CAST(lot_area AS DOUBLE) * lot_area AS lot_area_sq,
    CAST(overall_qual AS DOUBLE) * gr_liv_area AS qual_x_area,
    CAST(neighborhood IS NOT DISTINCT FROM 'Highquill' AS INTEGER) AS premium_flag,
    CAST(premium_flag AS DOUBLE) * gr_liv_area AS premium_x_area,
    CAST(year_built AS DOUBLE) * overall_cond AS year_x_cond
FROM home_sales
