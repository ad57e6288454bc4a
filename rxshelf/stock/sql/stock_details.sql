-- Stock rows with their catalog columns, exact value and calendar days until expiry.
SELECT *,
       stock_quantity * price_inr::DECIMAL(18, 4) AS worth,
       expiry_date - DATE '2026-05-24' AS days_ahead
FROM inventory JOIN medicines USING (medicine_id)
