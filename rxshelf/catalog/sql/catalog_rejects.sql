SELECT line_id, reason, csv_line FROM {{catalog/screened_lines}} WHERE reason IS NOT NULL
