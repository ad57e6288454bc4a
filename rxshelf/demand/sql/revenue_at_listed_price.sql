SELECT transaction_id, sale.medicine_id, sale_date,
       coalesce(change.price_inr, listed.price_inr) AS price_inr, changed_at AS price_changed_at,
       round(
           quantity_sold * coalesce(change.price_inr, listed.price_inr)::DECIMAL(18, 4), 2
       )::DOUBLE AS revenue_inr
FROM {{quality/accepted_sales}} sale
JOIN medicines listed USING (medicine_id)
LEFT JOIN {{catalog/catalog_changes}} change
  ON change.medicine_id = sale.medicine_id AND change.price_inr IS NOT NULL
 AND epoch_us(changed_at) <= epoch_us(sale_date)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY changed_at DESC, change.message_id DESC
) = 1
