SELECT medicine_id, min(lead_time_days) AS lead_time_days FROM suppliers GROUP BY ALL
