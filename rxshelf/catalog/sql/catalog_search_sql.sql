SELECT medicine_id, name, manufacturer_name,
       (SELECT coalesce(sum(stock_quantity), 0)::BIGINT FROM inventory
        WHERE medicine_id = found.medicine_id) AS stock_units,
       (SELECT coalesce(sum(quantity_sold), 0)::BIGINT FROM sales_transactions
        WHERE medicine_id = found.medicine_id) AS units_sold,
       (SELECT count(*) FROM suppliers WHERE medicine_id = found.medicine_id) AS offers
FROM medicines found
WHERE regexp_matches(name, '[fF][oO][rR][tT][eE]')
  AND regexp_matches(manufacturer_name, '[lL][aA][bB][sS]')
