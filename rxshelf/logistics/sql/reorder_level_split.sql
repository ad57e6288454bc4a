WITH levels AS (
    SELECT medicine_id, warehouse_location, sum(reorder_level)::BIGINT AS level
    FROM inventory
    GROUP BY ALL
),
shelves AS (
    SELECT medicine_id, warehouse_location, coalesce(sold, 0) AS units_sold,
           coalesce(level, 0) AS stored_level
    FROM {{logistics/shelf_sales}} FULL JOIN levels USING (medicine_id, warehouse_location)
),
totalled AS (
    SELECT *, sum(units_sold) OVER medicine AS all_sold,
           sum(stored_level) OVER medicine AS all_levels,
           sum(units_sold) OVER (PARTITION BY medicine_id ORDER BY warehouse_location) AS through
    FROM shelves
    WINDOW medicine AS (PARTITION BY medicine_id)
)
SELECT medicine_id, warehouse_location, units_sold, units_sold / all_sold AS demand_share,
       stored_level,
       (all_levels * through // all_sold - all_levels * (through - units_sold) // all_sold)::BIGINT
           AS suggested_level
FROM totalled
WHERE all_sold > 0
