WITH valid(table_name, id, message_id, medicine_id, amount) AS (
    SELECT 'inventory', inventory_id, message_id, medicine_id, stock_quantity
    FROM stock_feed SEMI JOIN medicines USING (medicine_id)
    WHERE expiry_date IS NOT NULL AND warehouse_location IS NOT NULL
      AND stock_quantity >= 0 AND reorder_level >= 0
    UNION
    SELECT 'sales_transactions', transaction_id, message_id, medicine_id, quantity_sold
    FROM {{quality/sales_messages}} SEMI JOIN medicines USING (medicine_id)
    WHERE quantity_sold > 0 AND sold_on IS NOT NULL
    UNION
    SELECT 'suppliers', NULL, message_id, medicine_id, lead_time_days FROM {{quality/valid_quotes}}
),
held(table_name, id) AS (
    SELECT 'inventory', inventory_id FROM inventory
    UNION ALL SELECT 'sales_transactions', transaction_id FROM sales_transactions
    UNION ALL SELECT 'suppliers', supplier_id FROM suppliers
),
highest AS (
    SELECT table_name, greatest(max(id), 0) AS highest_id
    FROM (FROM held UNION ALL SELECT table_name, id FROM valid)
    GROUP BY ALL
)
SELECT table_name, id AS row_id, false AS was_numbered, message_id, medicine_id, amount
FROM valid ANTI JOIN held USING (table_name, id)
WHERE id IS NOT NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY table_name, id)
UNION ALL
SELECT table_name, highest_id + row_number() OVER (PARTITION BY table_name ORDER BY message_id),
       true, message_id, medicine_id, amount
FROM valid JOIN highest USING (table_name)
WHERE id IS NULL
