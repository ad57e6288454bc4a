WITH loaded AS {{plans/load_catalog_csv}}
SELECT 'medicines' AS table_name, count(*) AS row_count, count(*) AS medicine_count,
       (SELECT count(*) FROM {{catalog/catalog_rejects}}) AS rejected_rows
FROM loaded
UNION ALL
SELECT table_name, count(loaded.medicine_id), count(DISTINCT loaded.medicine_id),
       count(given.medicine_id) - count(loaded.medicine_id)
FROM {{plans/medicine_of_each_row}} given LEFT JOIN loaded USING (medicine_id)
WHERE table_name <> 'medicines'
GROUP BY ALL
