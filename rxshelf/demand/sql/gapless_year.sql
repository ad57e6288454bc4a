-- All 365 days up to now, numbered from 0, for each medicine that sold on any of them.
WITH sold AS (FROM {{demand/daily_sales}} WHERE sale_date BETWEEN '2025-05-25' AND '2026-05-24'),
calendar AS (SELECT day, DATE '2025-05-25' + day::INT AS sale_date FROM range(365) days(day))
SELECT medicine_id, day, sale_date, coalesce(day_qty, 0) AS day_qty
FROM (SELECT DISTINCT medicine_id FROM sold)
CROSS JOIN calendar
LEFT JOIN sold USING (medicine_id, sale_date)
