WITH present AS (
    SELECT message_id, id, changed_at,
           CASE WHEN COLUMNS(* EXCLUDE (message_id, id, changed_at))
                     NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
                THEN COLUMNS(* EXCLUDE (message_id, id, changed_at))
           END
    FROM catalog_feed
)
SELECT message_id, id AS medicine_id, name,
       if(regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(price AS DOUBLE)), try_cast(price AS DOUBLE), NULL) AS price_inr,
       coalesce(lower(present.is_discontinued) = 'true', false) AS is_discontinued,
       manufacturer_name, type, pack_size_label, short_composition1, short_composition2,
       price IS NOT NULL AND price_inr IS NULL AS price_unreadable,
       coalesce(lower(present.is_discontinued) NOT IN ('true', 'false'), true) AS flag_defaulted,
       changed_at
FROM present
