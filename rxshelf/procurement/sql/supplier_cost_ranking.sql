SELECT medicine_id, name, own.supplier_name, own.unit_cost, own.lead_time_days,
       1 + count(*) FILTER (rival.unit_cost < own.unit_cost) AS cost_rank,
       1 + count(*) FILTER (rival.lead_time_days < own.lead_time_days) AS speed_rank
FROM {{demand/top_sellers}}
JOIN medicines USING (medicine_id)
JOIN suppliers own USING (medicine_id)
JOIN suppliers rival USING (medicine_id)
GROUP BY medicine_id, name, own.supplier_id, own.supplier_name, own.unit_cost, own.lead_time_days
ORDER BY medicine_id, cost_rank, own.supplier_id
