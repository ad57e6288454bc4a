WITH days AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY medicine_id ORDER BY sale_date) AS gap
    FROM {{demand/daily_sales}}
    WHERE sale_date BETWEEN '2025-05-25' AND '2026-05-24'
),
sellers AS (
    SELECT medicine_id, count(*) AS selling_days, avg(gap) AS mean_gap_days,
           var_pop(day_qty) / avg(day_qty) ** 2 AS size_variation,
           100 * sum(gap) > 132 * count(gap) AS is_rare,
           100 * count(*) * sum(day_qty * day_qty) > 149 * sum(day_qty) * sum(day_qty) AS is_uneven
    FROM days
    GROUP BY medicine_id
    HAVING count(*) >= 2
)
SELECT * EXCLUDE (is_rare, is_uneven),
       if(is_rare, if(is_uneven, 'lumpy', 'intermittent'), if(is_uneven, 'erratic', 'smooth'))
           AS pattern
FROM sellers
