WITH listings AS (
    SELECT medicine_id, price_inr,
           try_cast(regexp_extract(pack_size_label, '\d+(\.\d+)?') AS DOUBLE) AS pack_size,
           [replace(lower(coalesce(text, '')), ' ', '') FOR text IN [
               short_composition1, short_composition2,
               regexp_replace(pack_size_label, '\d+(\.\d+)?', '')
           ]] AS kind
    FROM medicines
    WHERE price_inr > 0 AND short_composition1 IS NOT NULL AND pack_size > 0
)
SELECT medicine_id, pack_size, price_inr / pack_size AS unit_price,
       count(*) OVER peers AS peer_count,
       median(unit_price) OVER peers AS median_unit_price
FROM listings
WINDOW peers AS (PARTITION BY kind)
QUALIFY peer_count >= 5
    AND (unit_price > 3 * median_unit_price OR unit_price < median_unit_price / 3)
