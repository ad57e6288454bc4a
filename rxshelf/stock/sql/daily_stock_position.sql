WITH counts AS (
    SELECT *, make_timestamp(epoch_us(counted_at))::DATE AS since
    FROM {{quality/valid_counts}}
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, since ORDER BY counted_at DESC, message_id DESC
    ) = 1
),
states AS (
    SELECT *, lead(since) OVER (PARTITION BY inventory_id ORDER BY since NULLS FIRST) AS until
    FROM (FROM counts UNION ALL BY NAME FROM inventory) JOIN medicines USING (medicine_id)
),
days AS (SELECT DISTINCT warehouse_location, unnest([since, until]) AS stock_date FROM states)
SELECT warehouse_location, stock_date, count(*) FILTER (holds) AS stock_rows,
       count(*) FILTER (holds AND stock_quantity < reorder_level) AS low_rows,
       sum(if(holds, stock_quantity, 0))::BIGINT AS stock_units,
       round(sum(if(holds, stock_quantity, 0) * coalesce(price_inr, 0)::DECIMAL(18, 4)), 2)::DOUBLE
           AS stock_value_inr
FROM (
    SELECT *, coalesce(since <= stock_date, true) AND coalesce(stock_date < until, true) AS holds
    FROM days JOIN states USING (warehouse_location)
    WHERE stock_date IS NOT NULL
)
GROUP BY ALL
