-- Rows and measure total of each mart.
SELECT 'driver_standings' AS mart, count(*) AS row_count, sum(total_points) AS measure_total FROM {{driver_standings}}
UNION ALL SELECT 'constructor_standings', count(*), sum(total_points) FROM {{constructor_standings}}
UNION ALL SELECT 'driver_wins', count(*), sum(wins)::DOUBLE FROM {{driver_wins}}
UNION ALL SELECT 'driver_points_progression', count(*), sum(cumulative_points) FROM {{driver_points_progression}}
UNION ALL SELECT 'driver_consistency', count(*), sum(position_variance) FROM {{driver_consistency}}
UNION ALL SELECT 'constructor_reliability', count(*), sum(reliability_score) FROM {{constructor_reliability}}
UNION ALL SELECT 'points_efficiency', count(*), sum(points_efficiency) FROM {{points_efficiency}}
