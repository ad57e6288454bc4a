SELECT 'medicines' AS table_name, count(*) AS row_count,
       count(DISTINCT medicine_id) AS medicine_count
FROM medicines
UNION ALL SELECT 'inventory', count(*), count(DISTINCT medicine_id) FROM inventory
UNION ALL SELECT 'sales_transactions', count(*), count(DISTINCT medicine_id) FROM sales_transactions
UNION ALL SELECT 'suppliers', count(*), count(DISTINCT medicine_id) FROM suppliers
