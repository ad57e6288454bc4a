WITH days AS {{demand/daily_sales}},
spikes AS (
    SELECT medicine_id, own.sale_date, own.day_qty, avg(earlier.day_qty) AS baseline
    FROM days own JOIN days earlier USING (medicine_id)
    WHERE own.sale_date - earlier.sale_date BETWEEN 1 AND 28
    GROUP BY medicine_id, own.sale_date, own.day_qty
    HAVING count(*) >= 7 AND own.day_qty * count(*) > 2 * sum(earlier.day_qty)
),
runs AS (
    SELECT *,
           sale_date - row_number() OVER (PARTITION BY medicine_id ORDER BY sale_date)::INT AS run
    FROM spikes
)
SELECT medicine_id, min(sale_date) AS start_date, max(sale_date) AS end_date,
       sum(day_qty)::BIGINT AS episode_units, max(day_qty / baseline) AS peak_multiplier
FROM runs
GROUP BY medicine_id, run
