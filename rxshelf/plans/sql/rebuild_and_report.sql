-- The loaded tables take the given ones' names, so that the reports below read them instead.
WITH loaded AS MATERIALIZED {{plans/load_catalog_csv}},
stock AS (FROM inventory SEMI JOIN loaded USING (medicine_id)),
sales AS (FROM sales_transactions SEMI JOIN loaded USING (medicine_id)),
offers AS (FROM suppliers SEMI JOIN loaded USING (medicine_id))
FROM (
    WITH medicines AS (FROM loaded), inventory AS (FROM stock), sales_transactions AS (FROM sales),
         suppliers AS (FROM offers)
    SELECT 'table' AS output_kind, 'medicines' AS output_name, count(*) AS row_count,
           coalesce(sum(price_inr), 0) AS last_number_total
    FROM loaded
    UNION ALL SELECT 'table', 'inventory', count(*), coalesce(sum(reorder_level), 0) FROM stock
    UNION ALL
    SELECT 'table', 'sales_transactions', count(*), coalesce(sum(quantity_sold), 0) FROM sales
    UNION ALL SELECT 'table', 'suppliers', count(*), coalesce(sum(unit_cost), 0) FROM offers
    UNION ALL SELECT 'report', * EXCLUDE header FROM {{plans/export_reports}}
    UNION ALL
    SELECT 'chart', chart, count(amount), coalesce(sum(amount), 0)
    FROM unnest(['top10_fast_movers', 'monthly_trend', 'expiry_heatmap']) charts(chart)
    LEFT JOIN {{plans/export_chart_data}} USING (chart)
    GROUP BY chart
)
