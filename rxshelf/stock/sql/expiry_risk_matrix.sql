SELECT warehouse_location, coalesce(COLUMNS(* EXCLUDE warehouse_location), 0)::BIGINT
FROM (
    PIVOT {{stock/expiry_risk_counts}}
    ON bucket IN ('0_expired', '1_<=30d', '2_31-60d', '3_61-90d', '4_91-180d', '5_>180d')
    USING sum(n_skus)
)
ORDER BY warehouse_location
