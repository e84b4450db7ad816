-- Longest runs of days with at least 100 weekly cases per 100,000 residents, with their peaks.
WITH cells AS (
  SELECT uid, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
  FROM confirmed_us UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
),
totals AS (
  SELECT uid, day, coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY uid ORDER BY day), 0) AS total FROM cells
),
weekly AS (
  SELECT uid, day, total - lag(total, 7, 0) OVER (PARTITION BY uid ORDER BY day) AS cases FROM totals
),
hits AS (
  SELECT w.*, p.population, w.day - CAST(row_number() OVER (PARTITION BY w.uid ORDER BY w.day) AS INTEGER) AS run
  FROM weekly w JOIN deaths_us p USING (uid) WHERE p.population > 0 AND w.cases * 1000 >= p.population
)
SELECT h.uid, any_value(c.admin2) AS county, any_value(c.province_state) AS state, min(h.day) AS first_day, max(h.day) AS last_day,
       CAST(count(*) AS INTEGER) AS days, min_by(h.day, (-h.cases, h.day)) AS peak_day, CAST(max(h.cases) AS BIGINT) AS peak_cases,
       CAST(max(h.cases) AS DOUBLE) / any_value(h.population) * 100000 AS peak_per_100k
FROM hits h JOIN confirmed_us c USING (uid)
GROUP BY h.uid, h.run
