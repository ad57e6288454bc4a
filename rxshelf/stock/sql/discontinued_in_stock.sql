SELECT name, manufacturer_name, warehouse_location, stock_quantity,
       round(coalesce(worth, 0), 2)::DOUBLE AS deadstock_value_inr
FROM {{stock/stock_details}}
WHERE is_discontinued AND stock_quantity > 0
ORDER BY deadstock_value_inr DESC, medicine_id, inventory_id
LIMIT 30
