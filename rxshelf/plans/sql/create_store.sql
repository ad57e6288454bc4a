SELECT table_name, column_name, ordinal_position::BIGINT AS ordinal,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       column_name NOT IN ('price_inr', 'manufacturer_name', 'type', 'pack_size_label',
                           'short_composition1', 'short_composition2', 'last_restocked_date')
           AS is_required,
       ordinal = 1 AS is_key, 0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN ('medicines', 'inventory', 'sales_transactions', 'suppliers')
