-- The county series as one row per unit, day and measure.
SELECT 'confirmed' AS measure, uid, admin2 AS county, province_state AS state, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
FROM (SELECT uid, admin2, province_state, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
UNION ALL
SELECT 'deaths' AS measure, uid, admin2 AS county, province_state AS state, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
FROM (SELECT uid, admin2, province_state, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
