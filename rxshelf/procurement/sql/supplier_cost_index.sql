WITH RECURSIVE offers AS (
    SELECT supplier_name, medicine_id, ln(unit_cost) AS y
    FROM suppliers
    WHERE unit_cost > 0
    QUALIFY count(DISTINCT supplier_name) OVER (PARTITION BY medicine_id) >= 2
),
effects(pass, supplier_name, offers_compared, effect) AS (
    SELECT 0, supplier_name, count(*), 0::DOUBLE FROM offers GROUP BY supplier_name
    UNION ALL
    SELECT pass + 1, supplier_name, count(*), avg(y - medicine_level)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY medicine_id) AS medicine_level
        FROM offers JOIN effects USING (supplier_name)
        WHERE pass < 10
    )
    GROUP BY pass, supplier_name
)
SELECT supplier_name, offers_compared, exp(effect) AS cost_index FROM effects WHERE pass = 10
