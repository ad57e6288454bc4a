WITH lines AS (
    SELECT medicine_id, regr_slope(day_qty, day) AS slope,
           regr_intercept(day_qty, day) AS intercept,
           if(min(day_qty) < max(day_qty), regr_r2(day_qty, day), NULL) AS r_squared
    FROM {{demand/gapless_year}}
    GROUP BY ALL
)
SELECT *,
       greatest(list_sum([intercept + slope * day FOR day IN range(365, 395)]), 0) AS next_30d_units
FROM lines
