SELECT medicine_id, sale_date, sum(quantity_sold)::BIGINT AS day_qty, units / days AS daily_avg,
       day_qty / daily_avg AS spike_multiplier
FROM {{quality/accepted_sales}} JOIN {{demand/usual_days}} USING (medicine_id)
WHERE sale_date > DATE '2026-05-24' AND units > days
GROUP BY medicine_id, sale_date, units, days
HAVING day_qty * days > 2 * units
