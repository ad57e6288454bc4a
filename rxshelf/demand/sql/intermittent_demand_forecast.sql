WITH days AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY medicine_id ORDER BY sale_date) AS gap
    FROM {{demand/daily_sales}}
    WHERE sale_date <= DATE '2026-05-24'
),
series AS (
    SELECT medicine_id, count(*) AS selling_days, list(day_qty::DOUBLE ORDER BY sale_date) AS sizes,
           list(gap::DOUBLE ORDER BY sale_date)[2:] AS gaps
    FROM days
    GROUP BY ALL
    HAVING selling_days >= 2
)
SELECT medicine_id, selling_days,
       list_reduce(sizes, lambda so_far, size: 0.9 * so_far + 0.1 * size) AS smoothed_size,
       list_reduce(gaps, lambda so_far, gap: 0.9 * so_far + 0.1 * gap) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_forecast
FROM series
