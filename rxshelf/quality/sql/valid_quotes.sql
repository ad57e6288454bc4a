SELECT DISTINCT *
FROM offer_feed SEMI JOIN medicines USING (medicine_id)
WHERE supplier_name IS NOT NULL AND lead_time_days >= 0 AND unit_cost >= 0 AND isfinite(unit_cost)
