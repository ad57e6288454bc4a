WITH usable AS (
    SELECT medicine_id, sum(stock_quantity)::BIGINT AS units
    FROM inventory
    WHERE expiry_date > DATE '2026-05-24'
    GROUP BY ALL
)
SELECT medicine_id, sold / 365 AS avg_daily_sales, coalesce(units, 0) AS usable_units,
       usable_units / avg_daily_sales AS cover_days, lead_time_days,
       usable_units * 365 < lead_time_days * sold AS runs_out_first
FROM {{demand/units_sold}}
LEFT JOIN usable USING (medicine_id)
LEFT JOIN {{procurement/fastest_lead_time}} USING (medicine_id)
