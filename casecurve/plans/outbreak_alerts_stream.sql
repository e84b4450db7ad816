-- Spans of days on which a region's cases surge, by its current reports.
WITH reports AS (SELECT sno, province_state, country_region, confirmed, CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS day, CASE WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(last_update, '%m/%d/%Y %H:%M') WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS stamp FROM daily_reports),
latest AS (
  SELECT * FROM reports WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, province_state, country_region ORDER BY stamp DESC NULLS LAST, sno DESC) = 1
),
surges AS (
  SELECT a.province_state, a.country_region, a.day, a.confirmed - b.confirmed AS rise
  FROM latest a JOIN latest b ON a.day = b.day + 7 AND a.province_state IS NOT DISTINCT FROM b.province_state AND a.country_region IS NOT DISTINCT FROM b.country_region
  WHERE a.confirmed - b.confirmed >= 100 AND (a.confirmed - b.confirmed) * 10 >= b.confirmed
),
marked AS (SELECT *, CASE WHEN day - lag(day) OVER w <= 7 THEN 0 ELSE 1 END AS first FROM surges WINDOW w AS (PARTITION BY province_state, country_region ORDER BY day)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY province_state, country_region ORDER BY day) AS alert FROM marked)
SELECT province_state, country_region, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS surge_days, max(rise) AS peak_rise
FROM numbered GROUP BY province_state, country_region, alert
