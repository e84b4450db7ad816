-- New confirmed cases per country and day: the change of the country's running total from the previous day.
WITH cells AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
  FROM (SELECT country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
),
totals AS (SELECT country, day, CAST(sum(value) AS BIGINT) AS total FROM cells GROUP BY country, day),
first_day AS (SELECT min(day) AS d0 FROM totals)
SELECT t.country, t.day, t.total,
       CASE WHEN t.day = f.d0 THEN t.total ELSE t.total - p.total END AS new_cases
FROM totals t CROSS JOIN first_day f
LEFT JOIN totals p ON p.country IS NOT DISTINCT FROM t.country AND p.day = t.day - 1
