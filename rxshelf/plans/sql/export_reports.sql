WITH reports(report_name, header, numbers) AS (
    SELECT 'A1_low_stock_alert',
           'medicine_id,name,manufacturer_name,warehouse_location,stock_quantity,reorder_level,'
           || 'units_short',
           list(units_short::DOUBLE) FROM {{stock/low_stock_alert}}
    UNION ALL
    SELECT 'A2_expiring_soon',
           'name,warehouse_location,stock_quantity,expiry_date,days_to_expiry,bucket',
           list(days_to_expiry) FROM {{stock/expiring_soon}}
    UNION ALL
    SELECT 'A3_inventory_value_by_manufacturer',
           'manufacturer_name,distinct_skus,total_units,inventory_value_inr',
           list(inventory_value_inr) FROM {{stock/inventory_value_by_manufacturer}}
    UNION ALL
    SELECT 'B1_top_fast_movers_90d', 'medicine_id,name,manufacturer_name,total_sold,n_transactions',
           list(n_transactions) FROM {{demand/top_fast_movers}}
    UNION ALL
    SELECT 'B2_sales_velocity', 'medicine_id,name,sale_date,day_qty,rolling_7d_avg',
           list(rolling_7d_avg) FROM {{demand/sales_velocity}}
    UNION ALL
    SELECT 'B3_sales_spikes', 'medicine_id,name,sale_date,day_qty,daily_avg,spike_multiplier',
           list(spike_multiplier) FROM {{demand/sales_spikes}}
    UNION ALL
    SELECT 'C1_overstock_near_expiry',
           'name,warehouse_location,stock_quantity,reorder_level,expiry_date,days_to_expiry,'
           || 'value_at_risk_inr',
           list(value_at_risk_inr) FROM {{stock/overstock_near_expiry}}
    UNION ALL
    SELECT 'C2_discontinued_in_stock',
           'name,manufacturer_name,warehouse_location,stock_quantity,deadstock_value_inr',
           list(deadstock_value_inr) FROM {{stock/discontinued_in_stock}}
    UNION ALL
    SELECT 'D1_monthly_sales_by_season', 'month,season,units_sold,transactions',
           list(transactions) FROM {{demand/monthly_sales_by_season}}
    UNION ALL
    SELECT 'D2_top_per_season', 'season,rnk,name,units', list(units) FROM {{demand/top_per_season}}
    UNION ALL
    SELECT 'D3_seasonal_restocking_recs',
           'name,upcoming_season,season_units,avg_season_units,seasonal_lift,stock_quantity',
           list(stock_quantity) FROM {{demand/seasonal_restocking_recs}}
    UNION ALL
    SELECT 'E1_reorder_quantity',
           'name,stock_quantity,reorder_level,avg_daily_sales,lead_time_days,recommended_qty',
           list(recommended_qty) FROM {{procurement/reorder_quantity}}
    UNION ALL
    SELECT 'E2_supplier_cost_ranking',
           'medicine_id,name,supplier_name,unit_cost,lead_time_days,cost_rank,speed_rank',
           list(speed_rank) FROM {{procurement/supplier_cost_ranking}}
)
SELECT report_name, header, coalesce(len(numbers), 0) AS row_count,
       coalesce(list_sum(numbers), 0) AS last_number_total
FROM reports
