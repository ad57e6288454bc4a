WITH RECURSIVE offered AS (
    SELECT DISTINCT supplier_name, medicine_id, sold
    FROM suppliers JOIN {{demand/units_sold}} USING (medicine_id)
),
picks(pick_no, picked, added_medicines, added_units, covered) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL (
        SELECT pick_no + 1, supplier_name, count(*), sum(sold)::BIGINT AS gain,
               (SELECT covered FROM picks) || list(medicine_id)
        FROM (SELECT pick_no FROM picks WHERE pick_no < 10), offered
        WHERE medicine_id NOT IN (SELECT unnest(covered) FROM picks)
        GROUP BY pick_no, supplier_name
        ORDER BY gain DESC, supplier_name
        LIMIT 1
    )
)
SELECT pick_no, picked AS supplier_name, added_medicines, added_units,
       sum(added_units) OVER (ORDER BY pick_no)
           / (SELECT sum(quantity_sold) FROM sales_transactions) AS covered_share
FROM picks
WHERE pick_no > 0
