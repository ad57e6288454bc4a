WITH counts AS (
    SELECT *, stock_quantity < reorder_level AS is_low, lead(counted_at) OVER in_time AS next_at,
           row_number() OVER in_time AS turn
    FROM {{quality/valid_counts}}
    WINDOW in_time AS (PARTITION BY inventory_id ORDER BY counted_at, message_id)
),
low AS (
    SELECT *, turn - row_number() OVER (PARTITION BY inventory_id ORDER BY turn) AS spell
    FROM counts
    WHERE is_low
)
SELECT inventory_id, row_number() OVER (PARTITION BY inventory_id ORDER BY spell) AS spell_no,
       min(counted_at) AS started_at, last(next_at ORDER BY turn) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 3.6e9 AS low_hours,
       count(*) AS low_counts, min(stock_quantity) AS lowest_stock
FROM low
GROUP BY inventory_id, spell
