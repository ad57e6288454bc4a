WITH days AS (
    SELECT medicine_id, lead_time_days, recommended_qty, day,
           DATE '2025-05-25' + day::INT AS sale_date
    FROM {{procurement/reorder_rule}} CROSS JOIN range(365) calendar(day)
    WHERE lead_time_days BETWEEN 1 AND 365
),
demands AS (
    SELECT *,
           sum(coalesce(day_qty, 0)) OVER (
               PARTITION BY medicine_id ORDER BY day ROWS lead_time_days - 1 PRECEDING
           )::BIGINT AS demand
    FROM days LEFT JOIN {{demand/daily_sales}} USING (medicine_id, sale_date)
    QUALIFY day >= lead_time_days - 1
)
SELECT medicine_id, lead_time_days, recommended_qty, count(*) AS periods,
       count(*) FILTER (demand > recommended_qty) AS short_periods, max(demand) AS worst_demand,
       1 - short_periods / periods AS service_level
FROM demands
GROUP BY medicine_id, lead_time_days, recommended_qty
