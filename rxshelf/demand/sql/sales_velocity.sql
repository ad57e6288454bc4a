SELECT medicine_id, name, sale_date, day_qty,
       (200 * sum(day_qty) OVER week + count(*) OVER week) // (2 * count(*) OVER week) / 100
           AS rolling_7d_avg
FROM (FROM {{demand/units_sold}} ORDER BY sold DESC, medicine_id LIMIT 5)
JOIN {{demand/daily_sales}} USING (medicine_id)
JOIN medicines USING (medicine_id)
WINDOW week AS (PARTITION BY medicine_id ORDER BY sale_date ROWS 6 PRECEDING)
ORDER BY medicine_id, sale_date
