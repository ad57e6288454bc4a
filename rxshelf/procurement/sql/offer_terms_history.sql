WITH quotes AS (
    SELECT DISTINCT ON (supplier_name, medicine_id, quoted_at) *
    FROM {{quality/valid_quotes}}
    ORDER BY message_id DESC
),
versions AS (
    FROM quotes
    QUALIFY (lead_time_days, unit_cost) IS DISTINCT FROM lag((lead_time_days, unit_cost)) OVER (
        PARTITION BY supplier_name, medicine_id ORDER BY quoted_at
    )
)
SELECT supplier_name, medicine_id, quoted_at AS valid_from,
       lead(quoted_at) OVER (PARTITION BY supplier_name, medicine_id ORDER BY quoted_at)
           AS valid_to,
       lead_time_days, unit_cost
FROM versions
