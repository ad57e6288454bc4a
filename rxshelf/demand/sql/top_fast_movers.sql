WITH recent AS (
    SELECT medicine_id, sum(day_qty)::BIGINT AS total_sold,
           sum(transactions)::BIGINT AS n_transactions
    FROM {{demand/daily_sales}}
    WHERE sale_date >= DATE '2026-02-23'
    GROUP BY ALL
)
SELECT medicine_id, name, manufacturer_name, total_sold, n_transactions
FROM recent JOIN medicines USING (medicine_id)
ORDER BY total_sold DESC, medicine_id
LIMIT 20
