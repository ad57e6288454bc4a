SELECT month, sum(units_sold)::BIGINT AS units_sold
FROM {{demand/monthly_sales_by_season}}
GROUP BY ALL
ORDER BY ALL
