WITH RECURSIVE lots AS (
    SELECT *, coalesce(sold, 0) * days_ahead // 365 AS demand,
           row_number() OVER (PARTITION BY medicine_id ORDER BY expiry_date, inventory_id) AS turn
    FROM {{stock/stock_details}} LEFT JOIN {{demand/units_sold}} USING (medicine_id)
    WHERE stock_quantity > 0 AND days_ahead > 0
),
selling(medicine_id, turn, sold_before) AS (
    SELECT medicine_id, turn, 0::BIGINT FROM lots WHERE turn = 1
    UNION ALL
    SELECT medicine_id, turn + 1, sold_before + least(stock_quantity, demand - sold_before)
    FROM selling JOIN lots USING (medicine_id, turn)
)
SELECT inventory_id, medicine_id, expiry_date,
       least(stock_quantity, demand - sold_before) AS projected_sold,
       stock_quantity - projected_sold AS projected_waste,
       round(projected_waste * price_inr::DECIMAL(18, 4), 2)::DOUBLE AS waste_value_inr
FROM lots JOIN selling USING (medicine_id, turn)
