SELECT medicine_id, name, sum(stock_quantity)::BIGINT AS stock_units, last_sale_date,
       DATE '2026-05-24' - last_sale_date AS days_idle,
       round(sum(worth), 2)::DOUBLE AS stock_value_inr
FROM {{stock/stock_details}}
LEFT JOIN (
    SELECT medicine_id, max(sale_date) AS last_sale_date FROM sales_transactions GROUP BY ALL
) USING (medicine_id)
ANTI JOIN (FROM sales_transactions WHERE sale_date >= DATE '2026-02-23') USING (medicine_id)
GROUP BY ALL
HAVING stock_units > 0
