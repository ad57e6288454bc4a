WITH usual AS (
    SELECT medicine_id, median(quantity_sold)::DOUBLE AS median_sold
    FROM sales_transactions
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT transaction_id, medicine_id, sale_date, quantity_sold, median_sold
FROM sales_transactions JOIN usual USING (medicine_id)
WHERE quantity_sold > 10 * median_sold
