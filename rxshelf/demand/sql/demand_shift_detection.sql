-- The least squared error is the most variation explained, compared here to 12 decimals.
WITH splits AS (
    SELECT medicine_id, day, sale_date,
           sum(day_qty) OVER (medicine ORDER BY day) - day_qty AS earlier,
           sum(day_qty) OVER medicine - earlier AS later
    FROM {{demand/gapless_year}}
    WINDOW medicine AS (PARTITION BY medicine_id)
    QUALIFY count(*) FILTER (day_qty > 0) OVER medicine >= 30
)
SELECT medicine_id, sale_date AS shift_date, earlier / day AS mean_before,
       later / (365 - day) AS mean_after
FROM splits
WHERE day BETWEEN 28 AND 337
QUALIFY row_number() OVER (
    PARTITION BY medicine_id
    ORDER BY (earlier * earlier * (365 - day) + later * later * day) * 1000000000000
             // (day * (365 - day)) DESC, day
) = 1
