WITH known AS (SELECT medicine_id, true AS is_known FROM medicines),
sales AS (
    SELECT count(*) - count(COLUMNS('^(transaction_id|medicine_id|quantity_sold|sale_date)$'))
               AS "sales_feed not_null \1",
           count(*) FILTER (quantity_sold <= 0) AS "sales_feed range quantity_sold",
           count(sale_date) - count(sold_on) AS "sales_feed iso_date sale_date",
           count(medicine_id) - count(is_known) AS "sales_feed foreign_key medicine_id",
           count(transaction_id) - count(DISTINCT transaction_id)
               AS "sales_feed primary_key transaction_id",
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM sales_transactions))
               AS "sales_feed stored_key transaction_id"
    FROM {{quality/sales_messages}} LEFT JOIN known USING (medicine_id)
),
counts AS (
    SELECT count(*) - count(COLUMNS(
               '^(inventory_id|medicine_id|stock_quantity|reorder_level|expiry_date|warehouse.*)$'
           )) AS "stock_feed not_null \1",
           count(*) FILTER (stock_quantity < 0) AS "stock_feed range stock_quantity",
           count(*) FILTER (reorder_level < 0) AS "stock_feed range reorder_level",
           count(medicine_id) - count(is_known) AS "stock_feed foreign_key medicine_id"
    FROM (SELECT DISTINCT * FROM stock_feed) LEFT JOIN known USING (medicine_id)
),
quotes AS (
    SELECT count(*) - count(COLUMNS('^(supplier_name|medicine_id|lead_time_days|unit_cost)$'))
               AS "offer_feed not_null \1",
           count(*) FILTER (lead_time_days < 0) AS "offer_feed range lead_time_days",
           count(*) FILTER (unit_cost < 0 OR NOT isfinite(unit_cost))
               AS "offer_feed range unit_cost",
           count(medicine_id) - count(is_known) AS "offer_feed foreign_key medicine_id"
    FROM (SELECT DISTINCT * FROM offer_feed) LEFT JOIN known USING (medicine_id)
)
SELECT split_part(finding, ' ', 1) AS table_name, split_part(finding, ' ', 2) AS rule,
       split_part(finding, ' ', 3) AS column_name, violations
FROM (UNPIVOT (FROM sales, counts, quotes) ON COLUMNS(*) INTO NAME finding VALUE violations)
