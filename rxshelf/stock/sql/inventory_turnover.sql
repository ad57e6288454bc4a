WITH costed AS (
    SELECT manufacturer_name, price_inr::DECIMAL(24, 4) AS price,
           (SELECT min(unit_cost) FROM suppliers WHERE medicine_id = m.medicine_id)::DECIMAL(24, 4)
               AS cost,
           (SELECT coalesce(sum(stock_quantity), 0)::BIGINT FROM inventory
            WHERE medicine_id = m.medicine_id) AS held,
           (SELECT coalesce(sum(quantity_sold), 0)::BIGINT FROM sales_transactions
            WHERE medicine_id = m.medicine_id AND sale_date BETWEEN '2025-05-25' AND '2026-05-24')
               AS sold
    FROM medicines m
)
SELECT manufacturer_name, count(*) AS medicines,
       round(sum(held * cost), 2)::DOUBLE AS stock_cost_inr,
       round(sum(sold * cost), 2)::DOUBLE AS sold_cost_inr,
       sum(sold * cost) / nullif(sum(held * cost), 0) AS turns,
       coalesce(sum(sold * (price - cost)), 0) / nullif(sum(held * cost), 0) AS margin_return
FROM costed
WHERE cost IS NOT NULL
GROUP BY ALL
