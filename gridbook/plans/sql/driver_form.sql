WITH careers AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id, result_id)::INTEGER AS entry_no
    FROM {{parts/entries}}
    WHERE driver_id IS NOT NULL AND date IS NOT NULL
)
SELECT result_id, driver_id, date,
       avg(points) OVER recent AS form_points,
       avg(position_order) OVER recent AS form_finish,
       entry_no - max(CASE WHEN points > 0 THEN 0 ELSE entry_no END) OVER so_far AS scoring_streak,
       entry_no - max(CASE WHEN position_order = 1 THEN 0 ELSE entry_no END) OVER so_far AS winning_streak
FROM careers
WINDOW so_far AS (PARTITION BY driver_id ORDER BY entry_no),
       recent AS (PARTITION BY driver_id ORDER BY entry_no ROWS 4 PRECEDING)
