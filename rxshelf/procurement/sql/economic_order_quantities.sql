WITH demand AS (
    SELECT medicine_id, sum(day_qty) AS yearly_units, stddev_pop(day_qty) AS stddev_daily
    FROM {{demand/gapless_year}}
    GROUP BY ALL
),
lots AS (
    SELECT *, sqrt(2 * yearly_units * 500 / (0.25 * unit_cost)) AS lot,
           1.65 * stddev_daily * sqrt(lead_time_days) AS safety_stock
    FROM suppliers JOIN demand USING (medicine_id) JOIN medicines USING (medicine_id)
    WHERE unit_cost > 0 AND NOT is_discontinued
)
SELECT medicine_id, supplier_id, supplier_name, greatest(round(lot), 1)::BIGINT AS order_qty,
       365 * lot / yearly_units AS cycle_days,
       yearly_units * unit_cost + yearly_units / lot * 500
           + (lot / 2 + safety_stock) * 0.25 * unit_cost AS yearly_cost_inr
FROM lots
QUALIFY row_number() OVER (PARTITION BY medicine_id ORDER BY yearly_cost_inr, supplier_id) = 1
