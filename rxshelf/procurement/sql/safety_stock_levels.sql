WITH demand AS (
    SELECT medicine_id, avg(day_qty) AS mean_daily, stddev_pop(day_qty) AS stddev_daily
    FROM {{demand/gapless_year}}
    GROUP BY ALL
),
levels AS (
    SELECT medicine_id, sum(reorder_level)::BIGINT AS stored_reorder_level
    FROM inventory
    GROUP BY ALL
)
SELECT medicine_id, mean_daily, stddev_daily, lead_time_days,
       1.65 * stddev_daily * sqrt(lead_time_days) AS safety_stock,
       mean_daily * lead_time_days + safety_stock AS reorder_point, stored_reorder_level
FROM demand
JOIN {{procurement/fastest_lead_time}} USING (medicine_id)
LEFT JOIN levels USING (medicine_id)
