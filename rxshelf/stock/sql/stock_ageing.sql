WITH stock AS (
    SELECT *, DATE '2026-05-24' - last_restocked_date AS age,
           CASE WHEN age <= 30 THEN '0-30 days' WHEN age <= 60 THEN '31-60 days'
                WHEN age <= 90 THEN '61-90 days' WHEN age > 90 THEN 'over 90 days'
                ELSE 'unknown' END AS age_band
    FROM {{stock/stock_details}}
    WHERE stock_quantity > 0
),
bands AS (
    SELECT warehouse_location, age_band, count(*) AS stock_rows,
           sum(stock_quantity)::BIGINT AS stock_units, coalesce(sum(worth), 0) AS worth
    FROM stock
    GROUP BY ALL
)
SELECT * EXCLUDE (worth), round(worth, 2)::DOUBLE AS stock_value_inr,
       worth / nullif(sum(worth) OVER (PARTITION BY warehouse_location), 0) AS value_share
FROM bands
