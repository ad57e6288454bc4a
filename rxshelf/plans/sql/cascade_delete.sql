SELECT table_name, count(removed) AS rows_deleted, count(medicine_id) - rows_deleted AS rows_left,
       count(DISTINCT medicine_id) FILTER (removed IS NULL) AS medicines_left
FROM {{plans/medicine_of_each_row}}
LEFT JOIN (SELECT DISTINCT medicine_id, true AS removed FROM medicine_removals) USING (medicine_id)
GROUP BY table_name
