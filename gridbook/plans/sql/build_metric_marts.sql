SELECT * FROM {{parts/mart_summary}}
