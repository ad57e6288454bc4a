WITH stock AS (SELECT medicine_id, sum(stock_quantity)::BIGINT AS units FROM inventory GROUP BY ALL)
SELECT medicine_id,
       CASE WHEN a.name IS NULL THEN 'added' WHEN b.name IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       if(change_kind = 'changed', concat_ws(',',
           if(a.name <> b.name, 'name', NULL),
           if(a.price_inr IS DISTINCT FROM b.price_inr, 'price_inr', NULL),
           if(a.is_discontinued <> b.is_discontinued, 'is_discontinued', NULL),
           if(a.manufacturer_name IS DISTINCT FROM b.manufacturer_name, 'manufacturer_name', NULL),
           if(a.type IS DISTINCT FROM b.type, 'type', NULL),
           if(a.pack_size_label IS DISTINCT FROM b.pack_size_label, 'pack_size_label', NULL),
           if(a.short_composition1 IS DISTINCT FROM b.short_composition1,
              'short_composition1', NULL),
           if(a.short_composition2 IS DISTINCT FROM b.short_composition2,
              'short_composition2', NULL)
       ), NULL) AS changed_columns,
       a.price_inr AS old_price_inr, b.price_inr AS new_price_inr, coalesce(units, 0) AS stock_units
FROM medicines a
FULL JOIN {{plans/load_catalog_csv}} b USING (medicine_id)
LEFT JOIN stock USING (medicine_id)
WHERE changed_columns IS DISTINCT FROM ''
