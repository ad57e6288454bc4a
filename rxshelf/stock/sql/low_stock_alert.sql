SELECT medicine_id, name, manufacturer_name, warehouse_location, stock_quantity, reorder_level,
       reorder_level - stock_quantity AS units_short
FROM {{stock/stock_details}}
WHERE units_short > 0 AND NOT is_discontinued
ORDER BY units_short DESC, medicine_id, inventory_id
LIMIT 50
