WITH offers AS (SELECT *, unit_cost::DECIMAL(24, 4) AS cost FROM suppliers),
chosen AS (
    FROM offers JOIN {{demand/units_sold}} USING (medicine_id)
    QUALIFY row_number() OVER (PARTITION BY medicine_id ORDER BY cost, supplier_name) = 1
),
compared AS (
    SELECT *,
           (SELECT min(cost) FROM offers
            WHERE medicine_id = chosen.medicine_id AND supplier_name <> chosen.supplier_name)
               AS other_cost
    FROM chosen
)
SELECT supplier_name, count(*) AS medicines_supplied,
       round(sum(sold * cost), 2)::DOUBLE AS spend_inr,
       round(coalesce(sum(sold * (other_cost - cost)), 0), 2)::DOUBLE AS extra_cost_inr,
       count(*) FILTER (other_cost IS NULL) AS stranded_medicines,
       sum(if(other_cost IS NULL, sold, 0))::BIGINT AS stranded_units
FROM compared
GROUP BY ALL
