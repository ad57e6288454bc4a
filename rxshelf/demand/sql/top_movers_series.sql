SELECT name, total_sold
FROM {{demand/top_fast_movers}}
ORDER BY total_sold DESC, medicine_id
LIMIT 10
