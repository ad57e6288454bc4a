SELECT stockout.message_id AS count_message_id, transaction_id, medicine_id, warehouse_location,
       quantity_sold, received_at
FROM {{quality/valid_counts}} stockout JOIN {{quality/accepted_sales}} USING (medicine_id)
WHERE stock_quantity = 0
  AND received_at >= counted_at AND epoch_us(received_at) - epoch_us(counted_at) < 24 * 3.6e9
