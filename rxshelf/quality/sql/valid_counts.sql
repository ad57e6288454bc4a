SELECT DISTINCT *
FROM stock_feed SEMI JOIN medicines USING (medicine_id)
WHERE inventory_id IS NOT NULL AND expiry_date IS NOT NULL AND warehouse_location IS NOT NULL
  AND stock_quantity >= 0 AND reorder_level >= 0
