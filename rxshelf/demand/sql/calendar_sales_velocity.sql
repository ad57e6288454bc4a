SELECT medicine_id, sale_date, day_qty,
       avg(day_qty) OVER (PARTITION BY medicine_id ORDER BY day ROWS 6 PRECEDING) AS rolling_7d_avg
FROM (
    FROM {{demand/gapless_year}}
    QUALIFY sum(day_qty) OVER (PARTITION BY medicine_id ORDER BY day) > 0
)
