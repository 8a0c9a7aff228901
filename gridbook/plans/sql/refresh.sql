SELECT table_name, row_count FROM {{full_refresh}}
