WITH listed AS (
    SELECT *, row(forename, surname, nationality, number) AS attributes
    FROM {{parts/driver_records}}
    QUALIFY row_number() OVER (PARTITION BY driver_id, season ORDER BY page_id, place) = 1
), changed AS (
    SELECT * FROM listed
    WINDOW seasons AS (PARTITION BY driver_id ORDER BY season)
    QUALIFY row_number() OVER seasons = 1 OR attributes IS DISTINCT FROM lag(attributes) OVER seasons
)
SELECT driver_id, row_number() OVER seasons::INTEGER AS version,
       season AS from_season, lead(season) OVER seasons AS until_season,
       forename, surname, nationality, number
FROM changed
WINDOW seasons AS (PARTITION BY driver_id ORDER BY season)
