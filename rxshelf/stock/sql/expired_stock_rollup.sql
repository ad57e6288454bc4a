SELECT CASE grouping(warehouse_location, manufacturer_name)
           WHEN 0 THEN 'both' WHEN 1 THEN 'warehouse' WHEN 2 THEN 'manufacturer' ELSE 'total'
       END AS grouped_by,
       warehouse_location,
       manufacturer_name,
       count(DISTINCT medicine_id) AS distinct_skus,
       sum(stock_quantity)::BIGINT AS expired_units,
       sum(if(price_inr IS NULL, stock_quantity, 0))::BIGINT AS unpriced_units,
       round(sum(coalesce(worth, 0)), 2)::DOUBLE AS expired_value_inr
FROM {{stock/stock_details}}
WHERE stock_quantity > 0 AND days_ahead <= 0
GROUP BY CUBE (warehouse_location, manufacturer_name)
HAVING count(*) > 0
