WITH usable AS (
    SELECT medicine_id, warehouse_location, sum(stock_quantity)::BIGINT AS units
    FROM inventory
    WHERE expiry_date > DATE '2026-05-24'
    GROUP BY ALL
),
shelves AS (
    SELECT medicine_id, warehouse_location, sold, lead_time_days,
           coalesce(units, 0) AS usable_units,
           usable_units - ceil(coalesce(sold, 0) * lead_time_days / 365)::BIGINT AS balance
    FROM {{logistics/shelf_sales}}
    FULL JOIN usable USING (medicine_id, warehouse_location)
    LEFT JOIN {{procurement/fastest_lead_time}} USING (medicine_id)
)
SELECT medicine_id, warehouse_location, sold / 365 AS avg_daily_sales, usable_units,
       usable_units / avg_daily_sales AS cover_days, lead_time_days,
       if(balance > 0, 0, -balance) AS units_short,
       if(balance IS NULL, NULL, (
           SELECT coalesce(sum(other.balance), 0)::BIGINT
           FROM shelves other
           WHERE other.medicine_id = own.medicine_id
             AND other.warehouse_location <> own.warehouse_location AND other.balance > 0
       )) AS spare_elsewhere
FROM shelves own
WHERE sold > 0
