WITH RECURSIVE listings AS (
    SELECT medicine_id, replace(lower(name), ' ', '') AS spelling,
           [replace(lower(coalesce(text, '')), ' ', '') FOR text IN
               [manufacturer_name, pack_size_label, short_composition1, short_composition2]
           ] AS product,
           [spelling[:place - 1] || spelling[place + 1:] FOR place IN range(1, len(spelling) + 1)]
               AS shortened
    FROM medicines
),
links AS (
    SELECT a.medicine_id, b.medicine_id AS linked
    FROM listings a JOIN listings b USING (product)
    WHERE a.spelling = b.spelling OR a.spelling IN b.shortened OR b.spelling IN a.shortened
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
),
reached(origin, medicine_id) AS (
    SELECT medicine_id, medicine_id FROM medicines
    UNION
    SELECT origin, linked FROM reached JOIN links USING (medicine_id)
)
SELECT origin AS medicine_id, min(medicine_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY origin
HAVING group_size > 1
