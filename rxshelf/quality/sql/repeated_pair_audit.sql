SELECT 'inventory' AS table_name, medicine_id, warehouse_location AS counterpart,
       count(*) AS row_count,
       count(DISTINCT (stock_quantity, reorder_level, last_restocked_date, expiry_date))
           AS versions,
       min(inventory_id) AS first_id, max(inventory_id) AS last_id
FROM inventory
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'suppliers', medicine_id, supplier_name, count(*),
       count(DISTINCT (lead_time_days, unit_cost)),
       min(supplier_id), max(supplier_id)
FROM suppliers
GROUP BY ALL
HAVING count(*) > 1
