-- Counties without an outbreak on 2021-05-02 within 100 km of one that has an outbreak.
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
placed AS (
  SELECT c.uid, c.admin2 AS county, c.province_state AS state, radians(c.lat) AS lat, radians(c.lon) AS lon, w.cases * 1000 >= p.population AS hit
  FROM weekly w JOIN deaths_us p USING (uid) JOIN confirmed_us c USING (uid)
  WHERE w.day = DATE '2021-05-02' AND p.population > 0 AND NOT (c.lat = 0 AND c.lon = 0)
),
pairs AS (
  SELECT a.uid, a.county, a.state, b.uid AS near_uid,
         2 * 6371.0 * asin(sqrt(least(1.0, power(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((a.lon - b.lon) / 2), 2)))) AS km
  FROM placed a, placed b WHERE NOT a.hit AND b.hit
)
SELECT uid, any_value(county) AS county, any_value(state) AS state, count(*) AS outbreaks_near, min_by(near_uid, (km, near_uid)) AS nearest_uid, min(km) AS nearest_km
FROM pairs WHERE km <= 100 GROUP BY uid
