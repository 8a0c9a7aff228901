-- The flattened pages take the place of the stored raw tables.
WITH drivers AS MATERIALIZED {{flatten_drivers}},
     constructors AS MATERIALIZED {{flatten_constructors}},
     races AS MATERIALIZED {{flatten_races}},
     results AS MATERIALIZED {{flatten_results}}
SELECT 'raw' AS layer, table_name, row_count, NULL::DOUBLE AS measure_total FROM {{table_row_counts}}
UNION ALL SELECT 'processed', * FROM {{parts/mart_summary}}
