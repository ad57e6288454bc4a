SELECT manufacturer_name, count(DISTINCT medicine_id) AS distinct_skus,
       sum(stock_quantity)::BIGINT AS total_units,
       round(sum(worth), 2)::DOUBLE AS inventory_value_inr
FROM {{stock/stock_details}}
WHERE worth IS NOT NULL
GROUP BY ALL
ORDER BY inventory_value_inr DESC, manufacturer_name NULLS FIRST
LIMIT 20
