SELECT DISTINCT record.* FROM {{catalog/screened_lines}} WHERE reason IS NULL
