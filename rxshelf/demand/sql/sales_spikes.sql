SELECT medicine_id, name, sale_date, day_qty,
       (200 * units + days) // (2 * days) / 100 AS daily_avg,
       (200 * day_qty * days + units) // (2 * units) / 100 AS spike_multiplier
FROM {{demand/daily_sales}}
JOIN {{demand/usual_days}} USING (medicine_id)
JOIN medicines USING (medicine_id)
WHERE day_qty * days > 2 * units AND units > days
ORDER BY spike_multiplier DESC, medicine_id, sale_date
LIMIT 25
