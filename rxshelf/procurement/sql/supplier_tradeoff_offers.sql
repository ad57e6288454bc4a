WITH cheapest AS (
    SELECT DISTINCT ON (medicine_id) medicine_id, unit_cost AS cost, lead_time_days AS days
    FROM suppliers
    ORDER BY unit_cost, lead_time_days
)
SELECT supplier_id, medicine_id, supplier_name, unit_cost, lead_time_days,
       unit_cost - cost AS extra_cost, days - lead_time_days AS days_saved
FROM suppliers own JOIN cheapest USING (medicine_id)
WHERE NOT EXISTS (
    FROM suppliers rival
    WHERE rival.medicine_id = own.medicine_id
      AND rival.unit_cost <= own.unit_cost AND rival.lead_time_days <= own.lead_time_days
      AND (rival.unit_cost < own.unit_cost OR rival.lead_time_days < own.lead_time_days)
)
