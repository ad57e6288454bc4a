SELECT medicine_id, warehouse_location, sum(quantity_sold)::BIGINT AS sold
FROM sales_transactions JOIN sale_warehouses USING (transaction_id)
GROUP BY ALL
