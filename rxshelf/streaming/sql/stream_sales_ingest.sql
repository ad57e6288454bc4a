SELECT * EXCLUDE received_at FROM {{quality/accepted_sales}}
