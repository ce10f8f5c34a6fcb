-- Every categorical field as text, with null as the level 'Missing'.
SELECT id, coalesce(CAST(COLUMNS(* EXCLUDE (id)) AS VARCHAR), 'Missing')
FROM (
    SELECT id,
        ms_sub_class, ms_zoning, street, alley, lot_shape, land_contour, utilities, lot_config,
        land_slope, neighborhood, condition1, condition2, bldg_type, house_style, roof_style,
        roof_matl, exterior1st, exterior2nd, mas_vnr_type, exter_qual, exter_cond, foundation,
        bsmt_qual, bsmt_cond, bsmt_exposure, bsmt_fin_type1, bsmt_fin_type2, heating,
        heating_qc, central_air, electrical, kitchen_qual, functional, fireplace_qu,
        garage_type, garage_finish, garage_qual, garage_cond, paved_drive, pool_qc, fence,
        misc_feature, sale_type, sale_condition
    FROM home_sales
)
