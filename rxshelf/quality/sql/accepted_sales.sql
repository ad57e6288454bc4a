SELECT transaction_id, medicine_id, quantity_sold, sold_on AS sale_date, season, message_id,
       received_at
FROM {{quality/sales_messages}} JOIN {{quality/month_seasons}} ON month_no = month(sold_on)
WHERE fault IS NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
