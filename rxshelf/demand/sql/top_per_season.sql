WITH totals AS {{demand/season_sales}}
SELECT season,
       1 + (SELECT count(*) FROM totals rival
            WHERE rival.season = own.season AND rival.season_units > own.season_units) AS rnk,
       name, season_units AS units
FROM totals own JOIN medicines USING (medicine_id)
WHERE rnk <= 5
ORDER BY season, rnk, medicine_id
