SELECT medicine_id, sum(quantity_sold) AS units, count(DISTINCT sale_date) AS days
FROM sales_transactions
GROUP BY ALL
