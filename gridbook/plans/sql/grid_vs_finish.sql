SELECT result_id, driver, year, race_name, grid, position_order, grid - position_order AS places_gained
FROM {{parts/entries}}
