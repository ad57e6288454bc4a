SELECT medicine_id, sale_date, sum(quantity_sold)::BIGINT AS day_qty, count(*) AS transactions
FROM sales_transactions
GROUP BY ALL
