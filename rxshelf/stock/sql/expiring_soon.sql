SELECT name, warehouse_location, stock_quantity, expiry_date, days_ahead - 1 AS days_to_expiry,
       ['0-30 days', '31-60 days', '61-90 days'][days_to_expiry // 30 + 1] AS bucket
FROM {{stock/stock_details}}
WHERE days_ahead BETWEEN 1 AND 90
ORDER BY days_ahead, medicine_id, inventory_id
LIMIT 100
