-- The three global series as one row per input row, day and measure.
SELECT 'confirmed' AS measure, province_state AS province, country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
FROM (SELECT province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
UNION ALL
SELECT 'deaths' AS measure, province_state AS province, country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
FROM (SELECT province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
UNION ALL
SELECT 'recovered' AS measure, province_state AS province, country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
FROM (SELECT province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global_edit)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
