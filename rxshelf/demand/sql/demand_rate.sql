SELECT medicine_id, sold / 365 AS daily_rate FROM {{demand/units_sold}}
