WITH periods AS (
    SELECT manufacturer_name, medicine_id, price_inr::DECIMAL(18, 4) AS price,
           sum(if(sale_date < DATE '2026-02-23', quantity_sold, 0))::BIGINT AS earlier,
           sum(if(sale_date >= DATE '2026-02-23', quantity_sold, 0))::BIGINT AS recent
    FROM sales_transactions JOIN medicines USING (medicine_id)
    WHERE sale_date BETWEEN DATE '2025-11-24' AND DATE '2026-05-24' AND price_inr IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT *, (recent - earlier) * price AS change,
           CASE WHEN earlier = 0 THEN 'started' WHEN recent = 0 THEN 'stopped'
                WHEN recent > earlier THEN 'grew' ELSE 'shrank' END AS kind
    FROM periods
)
SELECT manufacturer_name, round(sum(earlier * price), 2)::DOUBLE AS earlier_revenue_inr,
       round(sum(if(kind = 'started', change, 0)), 2)::DOUBLE AS started_inr,
       round(sum(if(kind = 'grew', change, 0)), 2)::DOUBLE AS grew_inr,
       round(sum(if(kind = 'shrank', change, 0)), 2)::DOUBLE AS shrank_inr,
       round(sum(if(kind = 'stopped', change, 0)), 2)::DOUBLE AS stopped_inr,
       round(sum(recent * price), 2)::DOUBLE AS recent_revenue_inr
FROM moves
GROUP BY ALL
