-- New cases and deaths per week, by country and for the world.
WITH c AS (
  SELECT upper(trim(country_region)) AS country, day, coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY n ORDER BY day), 0) AS total
  FROM (SELECT *, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day
        FROM (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM confirmed_global)) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))))
),
d AS (
  SELECT upper(trim(country_region)) AS country, day, coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY n ORDER BY day), 0) AS total
  FROM (SELECT *, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day
        FROM (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM deaths_global)) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))))
),
totals AS (
  SELECT CASE WHEN grouping(country) = 1 THEN 'world' ELSE 'country' END AS scope, country, day AS week_end,
         CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM (SELECT country, day, total AS cases, NULL AS deaths FROM c UNION ALL SELECT country, day, NULL, total FROM d)
  WHERE dayofweek(day) = 6 GROUP BY GROUPING SETS ((country, day), (day))
),
new AS (
  SELECT *, cases - lag(cases, 1, 0) OVER w AS new_cases, deaths - lag(deaths, 1, 0) OVER w AS new_deaths
  FROM totals WINDOW w AS (PARTITION BY scope, country ORDER BY week_end)
),
pairs AS (SELECT *, lag(new_cases) OVER (PARTITION BY scope, country ORDER BY week_end) AS before FROM new)
SELECT scope, country, week_end, cases, new_cases, deaths, new_deaths,
       CASE WHEN before IS NULL OR new_cases IS NULL THEN NULL WHEN before = 0 THEN 0.0
            ELSE CAST(new_cases - before AS DOUBLE) / abs(before) * 100 END AS change_pct
FROM pairs
