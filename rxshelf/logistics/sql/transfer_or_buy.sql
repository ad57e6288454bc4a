WITH fastest AS (
    SELECT DISTINCT ON (medicine_id)
           medicine_id, supplier_id, lead_time_days, unit_cost::DECIMAL(18, 4) AS cost
    FROM suppliers
    ORDER BY lead_time_days, unit_cost, supplier_id
),
moves AS (
    FROM {{stock/stock_transfers}} LEFT JOIN fastest USING (medicine_id)
),
in_time AS (
    SELECT DISTINCT ON (medicine_id, from_warehouse, to_warehouse)
           medicine_id, from_warehouse, to_warehouse, rate_ids, transit_days,
           freight_per_unit::DECIMAL(18, 4) AS freight
    FROM moves JOIN {{logistics/freight_routes}} USING (from_warehouse, to_warehouse)
    WHERE lead_time_days IS NULL OR transit_days <= lead_time_days
    ORDER BY freight
)
SELECT medicine_id, from_warehouse, to_warehouse, units_moved, rate_ids, transit_days,
       round(units_moved * freight, 2)::DOUBLE AS freight_inr, supplier_id, lead_time_days,
       round(units_moved * cost, 2)::DOUBLE AS purchase_inr,
       CASE
           WHEN freight IS NULL AND cost IS NULL THEN 'unreachable'
           WHEN cost IS NULL OR freight < cost THEN 'transfer'
           ELSE 'buy'
       END AS decision
FROM moves LEFT JOIN in_time USING (medicine_id, from_warehouse, to_warehouse)
