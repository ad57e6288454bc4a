WITH costed AS (
    SELECT medicine_id, is_discontinued, min(unit_cost) AS cost,
           replace(lower(coalesce(short_composition1, '')), ' ', '') AS main,
           replace(lower(coalesce(short_composition2, '')), ' ', '') AS other,
           replace(lower(coalesce(pack_size_label, '')), ' ', '') AS pack
    FROM medicines JOIN suppliers USING (medicine_id)
    WHERE unit_cost > 0
    GROUP BY ALL
)
SELECT own.medicine_id, sold AS units_sold, own.cost AS unit_cost,
       rival.medicine_id AS equivalent_id, rival.cost AS equivalent_cost,
       round(sold * (own.cost::DECIMAL(24, 4) - rival.cost::DECIMAL(24, 4)), 2)::DOUBLE
           AS savings_inr
FROM costed own JOIN {{demand/units_sold}} USING (medicine_id)
JOIN costed rival USING (main, other, pack)
WHERE main <> '' AND pack <> '' AND NOT rival.is_discontinued AND rival.cost < own.cost
QUALIFY row_number() OVER (PARTITION BY own.medicine_id ORDER BY rival.cost, rival.medicine_id) = 1
