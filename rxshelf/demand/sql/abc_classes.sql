WITH ranked AS (
    SELECT medicine_id, sold * price_inr::DECIMAL(18, 4) AS revenue,
           row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS through, sum(revenue) OVER () AS whole
    FROM {{demand/units_sold}} JOIN medicines USING (medicine_id)
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, medicine_id)
)
SELECT medicine_id, revenue::DOUBLE AS revenue_inr, revenue_rank,
       through / whole AS cumulative_share,
       CASE WHEN (through - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (through - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
