-- Each sales message once, with its readable date and the first rule that it breaks.
SELECT DISTINCT *,
       if(regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date >= '0001',
          try_cast(sale_date AS DATE), NULL) AS sold_on,
       CASE WHEN transaction_id IS NULL OR medicine_id IS NULL OR quantity_sold IS NULL
                 OR sale_date IS NULL THEN 'missing_field'
            WHEN quantity_sold <= 0 THEN 'bad_quantity'
            WHEN sold_on IS NULL THEN 'bad_date'
            WHEN medicine_id NOT IN (SELECT medicine_id FROM medicines) THEN 'unknown_medicine'
       END AS fault
FROM sales_feed
