WITH cheapest AS (
    SELECT medicine_id, min(unit_cost)::DECIMAL(18, 4) AS cost FROM suppliers GROUP BY ALL
),
months AS (
    SELECT manufacturer_name, date_trunc('month', sale_date) AS first_day,
           sum(quantity_sold)::BIGINT AS units,
           coalesce(sum(quantity_sold * price_inr::DECIMAL(18, 4)), 0) AS revenue,
           coalesce(sum(quantity_sold * (price_inr::DECIMAL(18, 4) - cost)), 0) AS margin
    FROM sales_transactions
    JOIN medicines USING (medicine_id)
    LEFT JOIN cheapest USING (medicine_id)
    GROUP BY ALL
)
SELECT own.manufacturer_name, strftime(own.first_day, '%Y-%m') AS month, own.units AS units_sold,
       round(own.revenue, 2)::DOUBLE AS revenue_inr, round(own.margin, 2)::DOUBLE AS margin_inr,
       own.units / earlier.units - 1 AS units_growth
FROM months own
LEFT JOIN months earlier
  ON earlier.manufacturer_name IS NOT DISTINCT FROM own.manufacturer_name
 AND earlier.first_day = own.first_day - INTERVAL 1 MONTH
