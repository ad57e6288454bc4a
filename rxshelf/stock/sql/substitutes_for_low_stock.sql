WITH stock AS (
    SELECT *, replace(lower(coalesce(short_composition1, '')), ' ', '') AS main,
           replace(lower(coalesce(short_composition2, '')), ' ', '') AS other
    FROM {{stock/stock_details}}
),
spare AS (
    FROM stock
    WHERE stock_quantity > reorder_level AND days_ahead > 0 AND NOT is_discontinued
      AND price_inr > 0 AND main <> ''
)
SELECT low.inventory_id, low.medicine_id, low.warehouse_location,
       count(DISTINCT spare.medicine_id) AS substitute_count,
       first(spare.medicine_id ORDER BY spare.price_inr, spare.medicine_id) AS substitute_id,
       min(spare.price_inr) AS substitute_price_inr
FROM stock low
LEFT JOIN spare
  ON spare.warehouse_location = low.warehouse_location AND spare.main = low.main
 AND spare.other = low.other AND spare.medicine_id <> low.medicine_id
WHERE low.stock_quantity < low.reorder_level
GROUP BY ALL
