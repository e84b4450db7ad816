-- Each current report's confirmed count against the global confirmed series cell for the same region and day.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS day, province_state, country_region, sno, CASE WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(last_update, '%m/%d/%Y %H:%M') WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS last_update, confirmed, deaths, recovered
  FROM daily_reports
),
latest AS (
  SELECT day, province_state, country_region, sno, last_update, confirmed, deaths, recovered FROM d
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, province_state, country_region ORDER BY last_update DESC NULLS LAST, sno DESC) = 1
),
s AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM confirmed_global)),
cells AS (
  SELECT rid, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
  FROM (SELECT rid, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM s) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
)
SELECT l.day, l.province_state, l.country_region, l.confirmed AS reported, c.value AS series,
       CASE WHEN s.rid IS NULL THEN 'no_series'
            WHEN (l.confirmed IS NULL AND c.value IS NULL) OR l.confirmed = CAST(c.value AS DOUBLE) THEN 'equal'
            ELSE 'differ' END AS status
FROM latest l
LEFT JOIN s ON s.province_state IS NOT DISTINCT FROM l.province_state AND s.country_region IS NOT DISTINCT FROM l.country_region
LEFT JOIN cells c ON c.rid = s.rid AND c.day = l.day
