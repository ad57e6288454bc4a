SELECT *, trunc(daily_rate * lead_time_days + daily_rate * 7)::BIGINT AS recommended_qty
FROM {{demand/demand_rate}} JOIN {{procurement/fastest_lead_time}} USING (medicine_id)
