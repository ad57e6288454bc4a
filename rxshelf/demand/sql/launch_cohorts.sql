WITH launches AS (
    SELECT medicine_id, date_trunc('month', min(sale_date)) AS launched
    FROM sales_transactions
    GROUP BY ALL
),
cohorts AS (SELECT launched, count(*) AS size FROM launches GROUP BY ALL)
SELECT strftime(launched, '%Y-%m') AS cohort, date_diff('month', launched, sale_date) AS months_on,
       count(DISTINCT medicine_id) AS medicines_sold, sum(quantity_sold)::BIGINT AS units_sold,
       count(DISTINCT medicine_id) / any_value(size) AS selling_share
FROM sales_transactions JOIN launches USING (medicine_id) JOIN cohorts USING (launched)
GROUP BY ALL
