WITH recent AS (
    SELECT medicine_id, sum(quantity_sold)::BIGINT AS units_90d
    FROM sales_transactions
    WHERE sale_date >= DATE '2026-02-23'
    GROUP BY ALL
)
SELECT medicine_id, name, if(count(supplier_name) = 0, 'no_supplier', 'single_supplier') AS gap,
       min(supplier_name) AS supplier_name, units_90d, count(DISTINCT inventory_id) AS low_rows
FROM recent
JOIN medicines USING (medicine_id)
LEFT JOIN suppliers USING (medicine_id)
LEFT JOIN (FROM inventory WHERE stock_quantity < reorder_level) USING (medicine_id)
WHERE NOT is_discontinued
GROUP BY ALL
HAVING count(DISTINCT suppliers.supplier_name) < 2
