SELECT medicine_id, sum(quantity_sold)::BIGINT AS sold FROM sales_transactions GROUP BY ALL
