WITH stock AS (
    SELECT medicine_id, sum(stock_quantity) AS units, sum(reorder_level) AS level
    FROM inventory
    GROUP BY ALL
)
SELECT group_id, group_size, coalesce(sum(units), 0)::BIGINT AS stock_units,
       coalesce(sum(level), 0)::BIGINT AS reorder_level,
       coalesce(sum(sold), 0)::BIGINT AS units_sold,
       coalesce(bool_or(units < level) AND sum(units) >= sum(level), false) AS covered_by_twin
FROM {{catalog/duplicate_listing_groups}}
LEFT JOIN stock USING (medicine_id)
LEFT JOIN {{demand/units_sold}} USING (medicine_id)
GROUP BY ALL
