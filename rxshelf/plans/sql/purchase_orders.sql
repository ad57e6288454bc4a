WITH low AS (
    SELECT medicine_id, count(*) AS low_rows
    FROM {{stock/stock_details}}
    WHERE stock_quantity < reorder_level AND NOT is_discontinued
    GROUP BY ALL
)
SELECT medicine_id, low_rows, supplier_id, supplier_name, recommended_qty AS order_qty,
       round(order_qty * unit_cost::DECIMAL(18, 4), 2)::DOUBLE AS order_cost_inr,
       DATE '2026-05-24' + lead_time_days::INT AS due_date
FROM low
JOIN {{procurement/reorder_rule}} USING (medicine_id)
JOIN suppliers USING (medicine_id, lead_time_days)
WHERE order_qty > 0
QUALIFY row_number() OVER (PARTITION BY medicine_id ORDER BY unit_cost, supplier_id) = 1
