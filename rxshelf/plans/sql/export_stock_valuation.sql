SELECT inventory_id, nullif(warehouse_location, '') AS warehouse_location, nullif(name, '') AS name,
       nullif(manufacturer_name, '') AS manufacturer_name, stock_quantity, expiry_date,
       round(worth, 2)::DOUBLE AS stock_value_inr
FROM {{stock/stock_details}}
