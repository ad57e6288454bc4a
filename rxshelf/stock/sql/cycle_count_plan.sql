SELECT inventory_id, medicine_id, warehouse_location, coalesce(classes.abc_class, 'C') AS abc_class,
       coalesce(make_timestamp(epoch_us(counted_at))::DATE, DATE '2026-05-24') AS last_counted_on,
       last_counted_on + CASE WHEN stock_quantity < reorder_level OR classes.abc_class = 'A' THEN 7
                              WHEN classes.abc_class = 'B' THEN 30 ELSE 90 END AS next_count_on
FROM {{plans/merge_stock}} LEFT JOIN {{demand/abc_classes}} classes USING (medicine_id)
