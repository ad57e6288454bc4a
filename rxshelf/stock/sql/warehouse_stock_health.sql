WITH stock AS (
    SELECT * REPLACE (coalesce(worth, 0) AS worth),
           stock_quantity < reorder_level AND NOT is_discontinued AS is_short,
           days_ahead BETWEEN 1 AND 90 AND stock_quantity > 2 * reorder_level AS is_at_risk
    FROM {{stock/stock_details}}
)
SELECT warehouse_location,
       count(*) AS stock_rows,
       round(sum(worth), 2)::DOUBLE AS stock_value_inr,
       count(*) FILTER (is_short) AS low_rows,
       sum(if(is_short, reorder_level - stock_quantity, 0))::BIGINT AS units_short,
       round(sum(if(days_ahead <= 0, worth, 0)), 2)::DOUBLE AS expired_value_inr,
       round(sum(if(is_at_risk, worth, 0)), 2)::DOUBLE AS value_at_risk_inr,
       round(sum(if(is_discontinued, worth, 0)), 2)::DOUBLE AS deadstock_value_inr
FROM stock
GROUP BY ALL
