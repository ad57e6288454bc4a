SELECT inventory_id, medicine_id, warehouse_location, stock_quantity, reorder_level,
       reorder_level - stock_quantity AS units_short, counted_at
FROM {{plans/merge_stock}} JOIN medicines USING (medicine_id)
WHERE units_short > 0 AND NOT is_discontinued
