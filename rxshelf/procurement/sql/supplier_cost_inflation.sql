WITH latest AS (
    FROM {{quality/valid_quotes}}
    QUALIFY row_number() OVER (
        PARTITION BY supplier_name, medicine_id ORDER BY quoted_at DESC, message_id DESC
    ) = 1
),
listed AS (
    SELECT supplier_name, medicine_id, min(unit_cost) AS old_cost, min(lead_time_days) AS old_days
    FROM suppliers
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sold, 0) * unit_cost::DECIMAL(24, 4) AS spend,
           coalesce(sold, 0) * old_cost::DECIMAL(24, 4) AS old_spend
    FROM latest JOIN listed USING (supplier_name, medicine_id)
    LEFT JOIN {{demand/units_sold}} USING (medicine_id)
)
SELECT supplier_name, count(*) AS medicines_requoted,
       count(*) FILTER (unit_cost > old_cost) AS cost_rises,
       count(*) FILTER (unit_cost < old_cost) AS cost_cuts,
       round(sum(spend - old_spend), 2)::DOUBLE AS extra_spend_inr,
       sum(spend)::DOUBLE / nullif(sum(old_spend), 0)::DOUBLE AS cost_index,
       avg(lead_time_days - old_days) AS mean_days_slower
FROM compared
GROUP BY ALL
