WITH balances AS (
    SELECT medicine_id, warehouse_location,
           sum(if(days_ahead > 0, stock_quantity, 0) - reorder_level) AS balance
    FROM {{stock/stock_details}}
    WHERE NOT is_discontinued
    GROUP BY ALL
),
queued AS (
    SELECT *,
           sum(abs(balance)) OVER (
               PARTITION BY medicine_id, sign(balance)
               ORDER BY abs(balance) DESC, warehouse_location
           ) AS through
    FROM balances
)
SELECT medicine_id, giver.warehouse_location AS from_warehouse,
       taker.warehouse_location AS to_warehouse,
       (least(giver.through, taker.through)
        - greatest(giver.through - giver.balance, taker.through + taker.balance))::BIGINT
           AS units_moved
FROM queued giver JOIN queued taker USING (medicine_id)
WHERE giver.balance > 0 AND taker.balance < 0 AND units_moved > 0
