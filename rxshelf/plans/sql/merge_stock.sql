SELECT * EXCLUDE message_id
FROM (FROM inventory UNION ALL BY NAME FROM {{quality/valid_counts}})
QUALIFY row_number() OVER (
    PARTITION BY inventory_id ORDER BY counted_at DESC NULLS LAST, message_id DESC
) = 1
