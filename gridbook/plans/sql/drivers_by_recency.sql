SELECT driver, last_year FROM {{driver_analysis}}
ORDER BY last_year DESC, driver
