-- Every version of each region's report of a day, with the time for which it was the newest.
WITH d AS (
  SELECT DISTINCT sno, CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS day, province_state, country_region, CASE WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(last_update, '%m/%d/%Y %H:%M') WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS stamp, confirmed
  FROM daily_reports
)
SELECT sno, day, province_state, country_region, CAST(row_number() OVER w AS INTEGER) AS version,
       stamp AS valid_from, lead(stamp) OVER w AS valid_to, confirmed, confirmed - lag(confirmed) OVER w AS confirmed_change
FROM d WHERE day IS NOT NULL
WINDOW w AS (PARTITION BY day, province_state, country_region ORDER BY stamp NULLS FIRST, sno)
