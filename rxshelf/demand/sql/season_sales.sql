SELECT medicine_id, season, sum(quantity_sold)::BIGINT AS season_units
FROM sales_transactions
GROUP BY ALL
