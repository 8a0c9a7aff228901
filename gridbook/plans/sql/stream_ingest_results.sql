SELECT * FROM {{flatten_results}}
