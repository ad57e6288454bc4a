WITH totals AS (
    SELECT strftime(sale_date, '%Y-%m') AS month, warehouse_location,
           sum(quantity_sold)::BIGINT AS units_sold, count(*) AS transactions,
           round(coalesce(sum(quantity_sold * price_inr::DECIMAL(18, 4)), 0), 2)::DOUBLE
               AS revenue_inr,
           sum(if(is_stocked OR warehouse_location IS NULL, 0, quantity_sold))::BIGINT
               AS unstocked_units
    FROM sales_transactions
    LEFT JOIN sale_warehouses USING (transaction_id)
    LEFT JOIN medicines USING (medicine_id)
    LEFT JOIN (
        SELECT DISTINCT medicine_id, warehouse_location, true AS is_stocked FROM inventory
    ) USING (medicine_id, warehouse_location)
    GROUP BY ALL
)
SELECT *, units_sold / sum(units_sold) OVER (PARTITION BY month) AS share_of_month FROM totals
