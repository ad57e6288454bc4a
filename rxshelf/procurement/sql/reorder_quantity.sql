SELECT name, stock_quantity, reorder_level, round(daily_rate, 2) AS avg_daily_sales, lead_time_days,
       recommended_qty
FROM {{stock/stock_details}} JOIN {{procurement/reorder_rule}} USING (medicine_id)
WHERE stock_quantity < reorder_level
ORDER BY recommended_qty DESC, medicine_id, inventory_id
LIMIT 30
