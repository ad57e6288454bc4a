SELECT 'top10_fast_movers' AS chart,
       row_number() OVER (ORDER BY total_sold DESC, medicine_id) AS ordinal,
       name AS label, NULL::VARCHAR AS bucket, total_sold AS amount
FROM {{demand/top_fast_movers}}
QUALIFY ordinal <= 10
UNION ALL
SELECT 'monthly_trend', row_number() OVER (ORDER BY month), month, NULL, units_sold
FROM {{demand/monthly_trend}}
UNION ALL
SELECT 'expiry_heatmap', row_number() OVER (ORDER BY warehouse_location, bucket), *
FROM (
    UNPIVOT {{stock/expiry_risk_matrix}}
    ON COLUMNS(* EXCLUDE warehouse_location) INTO NAME bucket VALUE amount
)
