SELECT transaction_id, medicine_id, sale_date, quantity_sold, sale.season AS stored_season,
       dated.season AS date_season
FROM sales_transactions sale JOIN {{quality/month_seasons}} dated ON month_no = month(sale_date)
WHERE stored_season <> date_season
