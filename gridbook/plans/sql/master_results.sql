SELECT * EXCLUDE (circuit_id) FROM {{parts/entries}}
