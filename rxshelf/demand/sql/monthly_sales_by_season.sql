SELECT strftime(sale_date, '%Y-%m') AS month, season, sum(quantity_sold)::BIGINT AS units_sold,
       count(*) AS transactions
FROM sales_transactions
GROUP BY ALL
ORDER BY ALL
