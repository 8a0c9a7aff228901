WITH fetched AS {{flatten_results}},
held AS (
    SELECT * FROM results WHERE race_id // 100 IN (SELECT race_id // 100 FROM fetched)
)
SELECT coalesce(o.result_id, n.result_id) AS result_id,
       CASE WHEN o.result_id IS NULL THEN 'added' WHEN n.result_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       list_filter([
           CASE WHEN o.race_id IS DISTINCT FROM n.race_id THEN 'race_id' END,
           CASE WHEN o.driver_id IS DISTINCT FROM n.driver_id THEN 'driver_id' END,
           CASE WHEN o.constructor_id IS DISTINCT FROM n.constructor_id THEN 'constructor_id' END,
           CASE WHEN o.number IS DISTINCT FROM n.number THEN 'number' END,
           CASE WHEN o.grid IS DISTINCT FROM n.grid THEN 'grid' END,
           CASE WHEN o.position IS DISTINCT FROM n.position THEN 'position' END,
           CASE WHEN o.position_text IS DISTINCT FROM n.position_text THEN 'position_text' END,
           CASE WHEN o.position_order IS DISTINCT FROM n.position_order THEN 'position_order' END,
           CASE WHEN o.points IS DISTINCT FROM n.points THEN 'points' END,
           CASE WHEN o.laps IS DISTINCT FROM n.laps THEN 'laps' END,
           CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END
       ], lambda name: name IS NOT NULL AND o.result_id = n.result_id) AS changed_columns,
       o.driver_id AS old_driver_id, n.driver_id AS new_driver_id, o.points AS old_points, n.points AS new_points
FROM held o FULL JOIN fetched n ON o.result_id = n.result_id
WHERE change_type <> 'changed' OR len(changed_columns) > 0
