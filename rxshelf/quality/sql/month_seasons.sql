SELECT season, unnest(months) AS month_no
FROM (VALUES ('Winter', [12, 1, 2]), ('Spring', [3, 4]), ('Summer', [5, 6, 7]),
             ('Monsoon', [8, 9, 10, 11])) seasons(season, months)
