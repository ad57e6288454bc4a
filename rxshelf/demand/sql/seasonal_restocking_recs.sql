WITH summer AS (
    SELECT medicine_id, sum(quantity_sold) FILTER (season = 'Summer')::BIGINT AS season_units,
           sum(quantity_sold) AS units, count(DISTINCT season) AS seasons
    FROM sales_transactions
    GROUP BY ALL
    HAVING 2 * season_units * seasons > 3 * units
)
SELECT name, 'Summer' AS upcoming_season, season_units,
       (20 * units + seasons) // (2 * seasons) / 10 AS avg_season_units,
       (200 * season_units * seasons + units) // (2 * units) / 100 AS seasonal_lift,
       stock_quantity
FROM summer JOIN {{stock/stock_details}} USING (medicine_id)
WHERE stock_quantity < season_units // 4
ORDER BY seasonal_lift DESC, medicine_id, inventory_id
LIMIT 20
