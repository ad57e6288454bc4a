SELECT name, warehouse_location, stock_quantity, reorder_level, expiry_date,
       days_ahead - 1 AS days_to_expiry, round(worth, 2)::DOUBLE AS value_at_risk_inr
FROM {{stock/stock_details}}
WHERE days_ahead BETWEEN 1 AND 90 AND stock_quantity > 2 * reorder_level AND worth IS NOT NULL
ORDER BY value_at_risk_inr DESC, medicine_id, inventory_id
LIMIT 50
