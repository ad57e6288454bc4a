WITH buckets(bucket, first_day, last_day) AS (
    VALUES ('0_expired', -1e9, 0), ('1_<=30d', 1, 30), ('2_31-60d', 31, 60), ('3_61-90d', 61, 90),
           ('4_91-180d', 91, 180), ('5_>180d', 181, 1e9)
)
SELECT warehouse_location, bucket, count(*) AS n_skus
FROM inventory JOIN buckets ON expiry_date - DATE '2026-05-24' BETWEEN first_day AND last_day
GROUP BY ALL
ORDER BY ALL
