WITH slots AS (
    SELECT medicine_id, 1::BIGINT AS slot, short_composition1 AS text FROM medicines
    UNION ALL
    SELECT medicine_id, 2, short_composition2 FROM medicines
),
parts AS (
    SELECT medicine_id, slot, trim(lower(split_part(text, '(', 1)), ' ') AS ingredient,
           if(contains(text, '('), text[strpos(text, '(') + 1:], '') AS rest,
           if(contains(rest, ')'), replace(lower(split_part(rest, ')', 1)), ' ', ''), '') AS dose,
           regexp_extract(dose, '^[0-9]+(\.[0-9]+)?') AS number,
           dose[length(number) + 1:] AS unit
    FROM slots
)
SELECT medicine_id, slot, ingredient, if(dose IN ('', 'na'), NULL, dose) AS dose_text,
       try_cast(number AS DOUBLE) * CASE
           WHEN unit IN ('g', 'gm') THEN 1000
           WHEN unit = 'mg' THEN 1
           WHEN unit IN ('mcg', chr(181) || 'g', chr(956) || 'g') THEN 0.001
       END AS dose_mg
FROM parts
WHERE ingredient != ''
