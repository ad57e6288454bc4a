SELECT medicine_id, sold AS quantity_sold
FROM {{demand/units_sold}}
ORDER BY sold DESC, medicine_id
LIMIT 10
