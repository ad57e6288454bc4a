WITH makers AS (
    SELECT trim(lower(split_part(short_composition1, '(', 1)), ' ') AS ingredient,
           manufacturer_name, sum(quantity_sold) AS units
    FROM sales_transactions JOIN medicines USING (medicine_id)
    WHERE ingredient <> '' AND manufacturer_name IS NOT NULL
    GROUP BY ALL
),
shares AS (SELECT *, units / sum(units) OVER (PARTITION BY ingredient) AS share FROM makers)
SELECT ingredient, count(*) AS manufacturers, sum(units)::BIGINT AS units_sold,
       first(manufacturer_name ORDER BY units DESC, manufacturer_name) AS leading_manufacturer,
       max(share) AS leader_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
