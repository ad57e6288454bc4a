WITH opening AS (
    SELECT medicine_id, sum(stock_quantity) AS stock, sum(reorder_level) AS reorder_level
    FROM inventory
    GROUP BY ALL
),
steps AS (
    SELECT *,
           stock - sum(quantity_sold) OVER (
               PARTITION BY medicine_id ORDER BY received_at, message_id
           ) AS remaining
    FROM {{quality/accepted_sales}} JOIN opening USING (medicine_id)
    WHERE sale_date > DATE '2026-05-24'
)
SELECT medicine_id, min(remaining)::BIGINT AS stock_left,
       arg_max(message_id, remaining) FILTER (remaining < reorder_level) AS low_message_id,
       arg_max(message_id, remaining) FILTER (remaining <= 0) AS out_message_id
FROM steps
GROUP BY ALL
