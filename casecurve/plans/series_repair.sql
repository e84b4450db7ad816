-- Per measure, region and day, the largest running total reported until then.
WITH cells AS (
  SELECT 'confirmed' AS measure, province_state AS province, country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
  FROM confirmed_global UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  UNION ALL
  SELECT 'deaths' AS measure, province_state AS province, country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
  FROM deaths_global UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  UNION ALL
  SELECT 'recovered' AS measure, province_state AS province, country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
  FROM recovered_global UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
),
held AS (SELECT measure, province, country, day, max(value) AS held FROM cells GROUP BY ALL),
highest AS (SELECT *, max(held) OVER (PARTITION BY measure, province, country ORDER BY day) AS value FROM held)
SELECT measure, province, country, day, value, value IS NOT NULL AND held IS DISTINCT FROM value AS repaired FROM highest
