WITH changes AS (
    FROM {{catalog/catalog_changes}}
    WHERE medicine_id IS NOT NULL AND price_inr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY medicine_id, changed_at ORDER BY message_id DESC) = 1
),
versions AS (
    FROM (
        SELECT medicine_id, changed_at, price_inr FROM changes
        UNION ALL SELECT medicine_id, NULL, price_inr FROM medicines
    )
    WINDOW in_time AS (PARTITION BY medicine_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR price_inr IS DISTINCT FROM lag(price_inr) OVER in_time
)
SELECT medicine_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY medicine_id ORDER BY changed_at NULLS FIRST) AS valid_to,
       price_inr
FROM versions
