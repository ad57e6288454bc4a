WITH report_dates AS (
    SELECT report_date, row_number() OVER (ORDER BY report_date) AS issue
    FROM (SELECT DISTINCT last_day(sale_date) AS report_date FROM sales_transactions)
),
lists AS (
    SELECT report_date, issue, medicine_id, sum(quantity_sold)::BIGINT AS total_sold,
           row_number() OVER (PARTITION BY issue ORDER BY total_sold DESC, medicine_id) AS place
    FROM report_dates JOIN sales_transactions ON sale_date BETWEEN report_date - 90 AND report_date
    GROUP BY report_date, issue, medicine_id
)
SELECT own.report_date, own.place, own.medicine_id, own.total_sold, earlier.place AS previous_place
FROM lists own
LEFT JOIN lists earlier ON earlier.medicine_id = own.medicine_id AND earlier.issue = own.issue - 1
WHERE own.place <= 20
