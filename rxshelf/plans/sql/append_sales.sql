FROM sales_transactions
UNION ALL
SELECT * EXCLUDE (message_id, received_at)
FROM {{quality/accepted_sales}} ANTI JOIN sales_transactions USING (transaction_id)
