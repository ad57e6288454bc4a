WITH changes AS (
    SELECT inventory_id, medicine_id, counted_at,
           counts.stock_quantity - coalesce(
               lag(counts.stock_quantity) OVER in_time, inventory.stock_quantity, 0
           ) AS change
    FROM {{quality/valid_counts}} counts LEFT JOIN inventory USING (inventory_id, medicine_id)
    WINDOW in_time AS (PARTITION BY inventory_id, medicine_id ORDER BY counted_at, message_id)
),
counted AS (
    SELECT medicine_id, count(*) AS counts, max(counted_at) AS last_counted_at,
           sum(greatest(change, 0))::BIGINT AS units_received,
           sum(greatest(-change, 0))::BIGINT AS units_gone
    FROM changes
    GROUP BY ALL
),
uncounted AS (
    SELECT medicine_id, count(*) AS stock_rows
    FROM inventory ANTI JOIN changes USING (inventory_id, medicine_id)
    GROUP BY ALL
),
sales AS (
    SELECT medicine_id, sum(quantity_sold)::BIGINT AS sold
    FROM {{quality/accepted_sales}} JOIN counted USING (medicine_id)
    WHERE sale_date > DATE '2026-05-24'
      AND (sale_date, received_at)
          <= (make_timestamp(epoch_us(last_counted_at))::DATE, last_counted_at)
    GROUP BY ALL
)
SELECT counted.*, coalesce(stock_rows, 0) AS uncounted_rows, coalesce(sold, 0) AS units_sold,
       units_gone - units_sold AS unexplained_units,
       round(unexplained_units * price_inr::DECIMAL(18, 4), 2)::DOUBLE AS unexplained_value_inr
FROM counted JOIN medicines USING (medicine_id)
LEFT JOIN sales USING (medicine_id) LEFT JOIN uncounted USING (medicine_id)
