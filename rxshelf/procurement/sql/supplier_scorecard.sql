WITH offers AS (
    SELECT *, unit_cost = min(unit_cost) OVER medicine AS is_cheapest,
           lead_time_days = min(lead_time_days) OVER medicine AS is_fastest,
           count(DISTINCT supplier_name) OVER medicine = 1 AS is_alone
    FROM suppliers LEFT JOIN medicines USING (medicine_id)
    WINDOW medicine AS (PARTITION BY medicine_id)
)
SELECT supplier_name, count(*) AS offers, count(DISTINCT medicine_id) AS medicines_offered,
       count(DISTINCT medicine_id) FILTER (is_cheapest) AS cheapest_for,
       count(DISTINCT medicine_id) FILTER (is_fastest) AS fastest_for,
       count(DISTINCT medicine_id) FILTER (is_alone) AS sole_source_for,
       median(lead_time_days) AS median_lead_days,
       avg(unit_cost / price_inr) FILTER (price_inr > 0) AS mean_cost_share
FROM offers
GROUP BY ALL
