WITH lengths(season, days) AS (
    VALUES ('Winter', 90), ('Spring', 61), ('Summer', 92), ('Monsoon', 122)
),
filled AS (
    SELECT medicine_id, season, days, sold, coalesce(season_units, 0) AS season_units
    FROM {{demand/units_sold}}
    CROSS JOIN lengths
    LEFT JOIN {{demand/season_sales}} USING (medicine_id, season)
)
SELECT medicine_id, season, season_units, (season_units / days) / (sold / 365) AS seasonal_index,
       season_units / days = max(season_units / days) OVER (PARTITION BY medicine_id) AS is_peak
FROM filled
