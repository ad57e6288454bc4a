WITH valued AS (
    SELECT warehouse_location, worth AS was,
           stock_quantity * merged.price_inr::DECIMAL(18, 4) AS becomes
    FROM {{stock/stock_details}} stock JOIN {{plans/merge_catalog}} merged USING (medicine_id)
)
SELECT warehouse_location, round(coalesce(sum(was), 0), 2)::DOUBLE AS value_before_inr,
       round(sum(if(becomes > was, becomes - was, 0)), 2)::DOUBLE AS price_gain_inr,
       round(sum(if(becomes < was, was - becomes, 0)), 2)::DOUBLE AS price_loss_inr,
       round(coalesce(sum(becomes) FILTER (was IS NULL), 0), 2)::DOUBLE AS newly_priced_inr,
       round(coalesce(sum(was) FILTER (becomes IS NULL), 0), 2)::DOUBLE AS now_unpriced_inr,
       round(coalesce(sum(becomes), 0), 2)::DOUBLE AS value_after_inr
FROM valued
GROUP BY ALL
