-- Totals per region and day from three global series, with gaps filled from the current daily report.
WITH cells AS (
  SELECT province_state AS p, country_region AS c, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value AS confirmed, NULL AS deaths, NULL AS recovered
  FROM confirmed_global UNPIVOT (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  UNION ALL
  SELECT province_state, country_region, CAST(strptime(name, 'd%Y_%m_%d') AS DATE), NULL, value, NULL
  FROM deaths_global UNPIVOT (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  UNION ALL
  SELECT province_state, country_region, CAST(strptime(name, 'd%Y_%m_%d') AS DATE), NULL, NULL, value
  FROM recovered_global_edit UNPIVOT (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
),
series AS (
  SELECT upper(trim(nfc_normalize(p))) AS province, upper(trim(nfc_normalize(c))) AS country, day,
         max(confirmed) AS confirmed, max(deaths) AS deaths, max(recovered) AS recovered
  FROM cells GROUP BY ALL
),
dated AS (
  SELECT upper(trim(nfc_normalize(province_state))) AS province, upper(trim(nfc_normalize(country_region))) AS country,
         CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS day,
         CASE WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(last_update, '%m/%d/%Y %H:%M')
              WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS stamp,
         sno, confirmed, deaths, recovered
  FROM daily_reports
),
reports AS (
  SELECT * FROM dated WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY province, country, day ORDER BY stamp DESC NULLS LAST, sno DESC NULLS LAST) = 1
)
SELECT coalesce(s.province, r.province) AS province, coalesce(s.country, r.country) AS country, coalesce(s.day, r.day) AS day,
       CAST(coalesce(s.confirmed, r.confirmed) AS DOUBLE) AS confirmed, CAST(coalesce(s.deaths, r.deaths) AS DOUBLE) AS deaths,
       CAST(coalesce(s.recovered, r.recovered) AS DOUBLE) AS recovered,
       CAST(s.confirmed IS NULL AND r.confirmed IS NOT NULL AS INT) + CAST(s.deaths IS NULL AND r.deaths IS NOT NULL AS INT)
         + CAST(s.recovered IS NULL AND r.recovered IS NOT NULL AS INT) AS from_reports
FROM series s FULL JOIN reports r
  ON s.day = r.day AND coalesce('=' || s.province, '') = coalesce('=' || r.province, '') AND coalesce('=' || s.country, '') = coalesce('=' || r.country, '')
WHERE coalesce(s.confirmed, r.confirmed, s.deaths, r.deaths, s.recovered, r.recovered) IS NOT NULL
