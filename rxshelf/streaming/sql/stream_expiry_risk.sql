WITH stock AS (
    SELECT *,
           greatest(max(epoch_us(counted_at)) OVER (),
                    epoch_us(TIMESTAMP '2026-05-24 12:00:00')) AS now,
           (epoch_us(expiry_date::TIMESTAMP) - now) / 86400e6 AS days
    FROM {{plans/merge_stock}}
)
SELECT warehouse_location,
       CASE WHEN days < 0 THEN '0_expired' WHEN days <= 30 THEN '1_<=30d'
            WHEN days <= 60 THEN '2_31-60d' WHEN days <= 90 THEN '3_61-90d'
            WHEN days <= 180 THEN '4_91-180d' ELSE '5_>180d' END AS bucket,
       count(*) AS n_skus, sum(stock_quantity)::BIGINT AS stock_units
FROM stock
GROUP BY ALL
