WITH latest AS (
    FROM {{quality/valid_quotes}}
    QUALIFY row_number() OVER (
        PARTITION BY supplier_name, medicine_id ORDER BY quoted_at DESC, message_id DESC
    ) = 1
),
held AS (
    SELECT supplier_name, medicine_id, min(unit_cost) AS stored_cost FROM suppliers GROUP BY ALL
)
SELECT medicine_id, supplier_name, stored_cost, unit_cost AS quoted_cost, quoted_at
FROM latest JOIN held USING (supplier_name, medicine_id)
WHERE unit_cost::DECIMAL(24, 4) > 1.05 * stored_cost::DECIMAL(24, 4)
