SELECT season, medicine_id, sum(quantity_sold)::BIGINT AS approx_units,
       sum(approx_units) OVER (PARTITION BY season)::BIGINT AS season_units
FROM sales_transactions
GROUP BY season, medicine_id
QUALIFY 200 * approx_units >= season_units
