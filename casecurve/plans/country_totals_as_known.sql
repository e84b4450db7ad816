-- Each country's totals at every month start, as known then and as known now.
WITH reports AS (SELECT sno, province_state, country_region, confirmed, deaths, CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS day, CASE WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(last_update, '%m/%d/%Y %H:%M') WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS stamp FROM daily_reports),
cutoffs AS (SELECT CAST(range AS DATE) AS cutoff FROM range(DATE '2020-02-01', DATE '2021-05-02', INTERVAL 1 MONTH)),
seen AS (
  SELECT cutoff, known, province_state, country_region, confirmed, deaths
  FROM reports, cutoffs, (VALUES (true), (false)) AS k(known)
  WHERE day < cutoff AND (NOT known OR stamp IS NULL OR stamp < cutoff)
  QUALIFY row_number() OVER (PARTITION BY cutoff, known, province_state, country_region ORDER BY day DESC, stamp DESC NULLS LAST, sno DESC) = 1
)
SELECT cutoff, country_region AS country, count(*) FILTER (known) AS regions, sum(confirmed) FILTER (known) AS confirmed, sum(deaths) FILTER (known) AS deaths,
       sum(confirmed) FILTER (NOT known) AS confirmed_now, sum(deaths) FILTER (NOT known) AS deaths_now
FROM seen GROUP BY cutoff, country_region HAVING count(*) FILTER (known) > 0
