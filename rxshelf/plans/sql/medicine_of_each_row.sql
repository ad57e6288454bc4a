-- The medicine of every row of every table, and one null per table so that none is without rows.
SELECT unnest(['medicines', 'inventory', 'sales_transactions', 'suppliers']) AS table_name,
       NULL::BIGINT AS medicine_id
UNION ALL SELECT 'medicines', medicine_id FROM medicines
UNION ALL SELECT 'inventory', medicine_id FROM inventory
UNION ALL SELECT 'sales_transactions', medicine_id FROM sales_transactions
UNION ALL SELECT 'suppliers', medicine_id FROM suppliers
