WITH ingredients AS (
    SELECT DISTINCT medicine_id, trim(lower(split_part(composition, '(', 1)), ' ') AS ingredient
    FROM medicines, unnest([short_composition1, short_composition2]) listed(composition)
    WHERE ingredient <> ''
),
weeks AS (
    SELECT ingredient, date_trunc('week', sale_date)::DATE AS week_start,
           sum(quantity_sold)::BIGINT AS week_units, count(DISTINCT medicine_id) AS medicines_sold
    FROM sales_transactions JOIN ingredients USING (medicine_id)
    GROUP BY ALL
)
SELECT ingredient, own.week_start, own.week_units,
       sum(if(own.week_start - other.week_start BETWEEN 7 AND 56, other.week_units, 0)) / 8
           AS baseline_units,
       own.medicines_sold
FROM weeks own JOIN weeks other USING (ingredient)
GROUP BY ingredient, own.week_start, own.week_units, own.medicines_sold
HAVING own.week_start - min(other.week_start) >= 56
   AND baseline_units > 1 AND own.week_units > 2 * baseline_units
