SELECT *, NULL::BIGINT AS batch_id FROM suppliers
UNION ALL
SELECT (SELECT coalesce(max(supplier_id), 0) FROM suppliers)
           + row_number() OVER (ORDER BY message_id),
       supplier_name, medicine_id, lead_time_days, unit_cost, batch_id
FROM {{quality/valid_quotes}}
ANTI JOIN (FROM offer_feed ANTI JOIN {{quality/valid_quotes}} USING (message_id)) USING (batch_id)
