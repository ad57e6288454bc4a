WITH arrivals AS (
    SELECT epoch_us(received_at) AS micros, make_timestamp(micros)::DATE - sold_on AS delay
    FROM {{quality/sales_messages}}
)
SELECT to_timestamp(floor(micros / 3.6e9) * 3600) AS hour_start, count(*) AS messages,
       count(*) - count(delay) AS undated, count(*) FILTER (delay > 0) AS late,
       count(*) FILTER (delay < 0) AS dated_ahead,
       coalesce(max(delay) FILTER (delay > 0), 0) AS max_days_late
FROM arrivals
GROUP BY ALL
