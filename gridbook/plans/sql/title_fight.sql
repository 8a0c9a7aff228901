SELECT * FROM {{season_cumulative}}
SEMI JOIN (SELECT * FROM {{season_standings}} WHERE rank <= 5) USING (series_id, year, driver)
