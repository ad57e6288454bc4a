WITH stock AS (
    SELECT medicine_id, name, coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
           count(DISTINCT warehouse_location) FILTER (stock_quantity > 0) AS warehouses,
           min(expiry_date) FILTER (stock_quantity > 0 AND expiry_date > DATE '2026-05-24')
               AS next_expiry_date
    FROM medicines LEFT JOIN inventory USING (medicine_id)
    GROUP BY ALL
),
demand AS (
    SELECT medicine_id, coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
           sum(if(sale_date >= DATE '2026-02-23', quantity_sold, 0))::BIGINT AS units_90d,
           count(DISTINCT sale_date) AS selling_days
    FROM medicines LEFT JOIN sales_transactions USING (medicine_id)
    GROUP BY ALL
),
supply AS (
    SELECT medicine_id, count(DISTINCT supplier_name) AS supplier_count,
           min(unit_cost) AS min_unit_cost, min(lead_time_days) AS min_lead_time_days
    FROM medicines LEFT JOIN suppliers USING (medicine_id)
    GROUP BY ALL
)
FROM stock JOIN demand USING (medicine_id) JOIN supply USING (medicine_id)
