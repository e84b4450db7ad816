-- Countries with the most confirmed cases on 2021-05-02 by the current reports; first 20 ranks.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS day, province_state, country_region, sno, CASE WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(last_update, '%m/%d/%Y %H:%M') WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS last_update, confirmed, deaths, recovered
  FROM daily_reports
),
latest AS (
  SELECT day, province_state, country_region, sno, last_update, confirmed, deaths, recovered FROM d
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, province_state, country_region ORDER BY last_update DESC NULLS LAST, sno DESC) = 1
),
daily AS (
  SELECT day, country_region AS country, count(*) AS regions, sum(confirmed) AS confirmed,
         sum(deaths) AS deaths, sum(recovered) AS recovered
  FROM latest GROUP BY day, country_region
)
SELECT CAST(row_number() OVER (ORDER BY confirmed DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS rank, country, confirmed
FROM daily WHERE day = DATE '2021-05-02'
QUALIFY rank <= 20
