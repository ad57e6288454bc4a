WITH RECURSIVE queues AS (
    -- Every stock row is sold twice: from its own warehouse's queue, and from one pooled queue.
    SELECT medicine_id, inventory_id, stock_quantity, days_ahead, is_pooled,
           if(is_pooled, '', warehouse_location) AS queue,
           (
               SELECT coalesce(sum(sold), 0)::BIGINT
               FROM {{logistics/shelf_sales}} shelf
               WHERE shelf.medicine_id = lot.medicine_id
                 AND (is_pooled OR shelf.warehouse_location = lot.warehouse_location)
           ) * days_ahead // 365 AS demand
    FROM {{stock/stock_details}} lot, (VALUES (true), (false)) modes(is_pooled)
    WHERE days_ahead BETWEEN 1 AND 90
),
lots AS MATERIALIZED (
    SELECT *,
           row_number() OVER (
               PARTITION BY medicine_id, is_pooled, queue ORDER BY days_ahead, inventory_id
           ) AS turn
    FROM queues
),
selling(medicine_id, is_pooled, queue, turn, sold_before) AS (
    SELECT medicine_id, is_pooled, queue, turn, 0::BIGINT FROM lots WHERE turn = 1
    UNION ALL
    SELECT medicine_id, is_pooled, queue, turn + 1, least(sold_before + stock_quantity, demand)
    FROM selling JOIN lots USING (medicine_id, is_pooled, queue, turn)
),
unsold AS (
    SELECT medicine_id, is_pooled, greatest(sold_before + stock_quantity - demand, 0) AS units
    FROM selling JOIN lots USING (medicine_id, is_pooled, queue, turn)
),
wasted AS (
    SELECT medicine_id, sum(if(is_pooled, 0, units))::BIGINT AS local_waste,
           sum(if(is_pooled, units, 0))::BIGINT AS pooled_waste
    FROM unsold
    GROUP BY ALL
)
SELECT medicine_id, name, local_waste, pooled_waste, local_waste - pooled_waste AS avoidable_units,
       round(avoidable_units * price_inr::DECIMAL(18, 4), 2)::DOUBLE AS avoidable_value_inr
FROM wasted JOIN medicines USING (medicine_id)
WHERE avoidable_units > 0
