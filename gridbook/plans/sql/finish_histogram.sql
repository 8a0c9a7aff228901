WITH finishes AS (
    SELECT driver, position_order,
           min(position_order) OVER (PARTITION BY driver) AS best,
           max(position_order) OVER (PARTITION BY driver) AS worst
    FROM {{parts/entries}}
    WHERE position_order IS NOT NULL
), stepped AS (
    SELECT *,
           list_min(list_filter(
               flatten(list_transform(range(10), lambda p: [10 ** p, 2 * 10 ** p, 5 * 10 ** p])),
               lambda s: floor(worst / s) - floor(best / s) + 1 <= 20
           )) AS step
    FROM finishes
)
SELECT driver, (floor(position_order / step) * step)::INTEGER AS bin_start,
       (floor(position_order / step) * step + step)::INTEGER AS bin_end, count(*) AS entries
FROM stepped
GROUP BY ALL
