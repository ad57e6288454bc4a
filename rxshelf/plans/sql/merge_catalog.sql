WITH latest AS (
    SELECT DISTINCT ON (medicine_id)
           * EXCLUDE (message_id, price_unreadable, flag_defaulted, changed_at)
    FROM {{catalog/catalog_changes}}
    WHERE medicine_id IS NOT NULL AND name IS NOT NULL
    ORDER BY changed_at DESC, message_id DESC
),
different AS (FROM latest EXCEPT FROM medicines)
SELECT *, 'unchanged' AS merge_action FROM medicines ANTI JOIN different USING (medicine_id)
UNION ALL SELECT *, 'updated' FROM different SEMI JOIN medicines USING (medicine_id)
UNION ALL SELECT *, 'inserted' FROM different ANTI JOIN medicines USING (medicine_id)
