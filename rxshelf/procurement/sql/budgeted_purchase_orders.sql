WITH lines AS (
    SELECT medicine_id, supplier_name, order_qty, order_cost_inr,
           usable_units * 365 / sold - lead_time_days AS slack_days,
           order_cost_inr::DECIMAL(24, 2) AS cost
    FROM {{plans/purchase_orders}}
    JOIN {{procurement/days_of_cover}} USING (medicine_id)
    JOIN {{demand/units_sold}} USING (medicine_id)
)
SELECT row_number() OVER queue AS priority, * EXCLUDE (cost),
       (sum(cost) OVER queue)::DOUBLE AS cumulative_cost_inr,
       2 * sum(cost) OVER queue <= sum(cost) OVER () AS is_funded
FROM lines
WINDOW queue AS (ORDER BY slack_days, medicine_id)
