WITH latest AS (
    SELECT DISTINCT ON (supplier_name, medicine_id) *
    FROM {{quality/valid_quotes}}
    ORDER BY quoted_at DESC, message_id DESC
)
SELECT coalesce(held.supplier_id, coalesce(max(held.supplier_id) OVER (), 0)
           + row_number() OVER (PARTITION BY held.supplier_id ORDER BY message_id)) AS supplier_id,
       supplier_name, medicine_id,
       coalesce(latest.lead_time_days, held.lead_time_days) AS lead_time_days,
       coalesce(latest.unit_cost, held.unit_cost) AS unit_cost, quoted_at
FROM suppliers held FULL JOIN latest USING (supplier_name, medicine_id)
