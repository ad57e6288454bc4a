-- Each record line of the export with its cleaned `record`, or the `reason` it cannot load.
WITH split AS (
    SELECT line_id, csv_line,
           regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM catalog_lines
    WHERE csv_line NOT IN ('', 'id,name,price(₹),Is_discontinued,manufacturer_name,type,'
                               || 'pack_size_label,short_composition1,short_composition2')
),
fields AS (
    SELECT *, [if(text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, text) FOR text IN
                  [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw]
              ] AS f
    FROM split
),
cleaned AS (
    SELECT line_id, csv_line,
           CASE WHEN array_to_string(raw, ',') IS DISTINCT FROM csv_line OR len(raw) > 9
                    THEN 'malformed'
                WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '\d{1,18}') THEN 'bad_id'
                WHEN f[2] IS NULL THEN 'missing_name'
           END AS fault,
           {medicine_id: try_cast(f[1] AS BIGINT), name: f[2],
            price_inr: if(regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND isfinite(try_cast(f[3] AS DOUBLE)), try_cast(f[3] AS DOUBLE), NULL),
            is_discontinued: coalesce(lower(f[4]) = 'true', false), manufacturer_name: f[5],
            type: f[6], pack_size_label: f[7], short_composition1: f[8], short_composition2: f[9]
           } AS record
    FROM fields
)
SELECT line_id, csv_line, record,
       coalesce(fault, if(count(DISTINCT record) OVER (PARTITION BY fault, record.medicine_id) > 1,
                          'conflicting_id', NULL)) AS reason
FROM cleaned
