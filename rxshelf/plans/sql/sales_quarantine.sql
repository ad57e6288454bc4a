SELECT sent.message_id, transaction_id, sent.medicine_id, sent.quantity_sold, sent.sale_date,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN logged.medicine_id IS NOT NULL THEN 'already_stored'
            WHEN sent.message_id = accepted.message_id THEN NULL
            WHEN sent.medicine_id = accepted.medicine_id AND sent.sold_on = accepted.sale_date
                 AND sent.quantity_sold = accepted.quantity_sold THEN 'resent'
            ELSE 'conflict'
       END AS reason
FROM {{quality/sales_messages}} sent
LEFT JOIN sales_transactions logged USING (transaction_id)
LEFT JOIN {{quality/accepted_sales}} accepted USING (transaction_id)
WHERE reason IS NOT NULL
