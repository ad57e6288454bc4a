SELECT medicine_id, name, sum(quantity_sold)::BIGINT AS total_sold, count(*) AS n_transactions
FROM {{plans/append_sales}} JOIN medicines USING (medicine_id)
WHERE sale_date + 90 >= (
    SELECT coalesce(make_timestamp(epoch_us(max(received_at)))::DATE, DATE '2026-05-24')
    FROM sales_feed
)
GROUP BY ALL
ORDER BY total_sold DESC, medicine_id
LIMIT 20
