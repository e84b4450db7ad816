-- Per region of each global series: copies, most NULL cells and falls of any copy, and whether it is set aside.
SELECT * FROM (
  WITH v AS (SELECT row_number() OVER () AS rid, * FROM (SELECT *, count(*) AS n FROM confirmed_global GROUP BY ALL)),
  cells AS (
    SELECT rid, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM v)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  ),
  nulls AS (SELECT rid, count(*) FILTER (WHERE value IS NULL) AS null_cells FROM cells GROUP BY rid),
  falls AS (
    SELECT c.rid, count(*) AS falls FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
    WHERE c.value < p.value GROUP BY c.rid
  ),
  per AS (
    SELECT v.province_state, v.country_region, v.n, nulls.null_cells, coalesce(falls.falls, 0) AS falls
    FROM v JOIN nulls ON nulls.rid = v.rid LEFT JOIN falls ON falls.rid = v.rid
  )
  SELECT 'confirmed_global' AS "table", province_state AS province, country_region AS country,
         CAST(sum(n) AS BIGINT) AS copies, CAST(max(null_cells) AS INTEGER) AS null_cells,
         CAST(max(falls) AS INTEGER) AS falls, (country_region IS NULL OR count(*) > 1) AS quarantined
  FROM per GROUP BY province_state, country_region
)
UNION ALL
SELECT * FROM (
  WITH v AS (SELECT row_number() OVER () AS rid, * FROM (SELECT *, count(*) AS n FROM deaths_global GROUP BY ALL)),
  cells AS (
    SELECT rid, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM v)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  ),
  nulls AS (SELECT rid, count(*) FILTER (WHERE value IS NULL) AS null_cells FROM cells GROUP BY rid),
  falls AS (
    SELECT c.rid, count(*) AS falls FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
    WHERE c.value < p.value GROUP BY c.rid
  ),
  per AS (
    SELECT v.province_state, v.country_region, v.n, nulls.null_cells, coalesce(falls.falls, 0) AS falls
    FROM v JOIN nulls ON nulls.rid = v.rid LEFT JOIN falls ON falls.rid = v.rid
  )
  SELECT 'deaths_global' AS "table", province_state AS province, country_region AS country,
         CAST(sum(n) AS BIGINT) AS copies, CAST(max(null_cells) AS INTEGER) AS null_cells,
         CAST(max(falls) AS INTEGER) AS falls, (country_region IS NULL OR count(*) > 1) AS quarantined
  FROM per GROUP BY province_state, country_region
)
UNION ALL
SELECT * FROM (
  WITH v AS (SELECT row_number() OVER () AS rid, * FROM (SELECT *, count(*) AS n FROM recovered_global GROUP BY ALL)),
  cells AS (
    SELECT rid, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM v)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  ),
  nulls AS (SELECT rid, count(*) FILTER (WHERE value IS NULL) AS null_cells FROM cells GROUP BY rid),
  falls AS (
    SELECT c.rid, count(*) AS falls FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
    WHERE c.value < p.value GROUP BY c.rid
  ),
  per AS (
    SELECT v.province_state, v.country_region, v.n, nulls.null_cells, coalesce(falls.falls, 0) AS falls
    FROM v JOIN nulls ON nulls.rid = v.rid LEFT JOIN falls ON falls.rid = v.rid
  )
  SELECT 'recovered_global' AS "table", province_state AS province, country_region AS country,
         CAST(sum(n) AS BIGINT) AS copies, CAST(max(null_cells) AS INTEGER) AS null_cells,
         CAST(max(falls) AS INTEGER) AS falls, (country_region IS NULL OR count(*) > 1) AS quarantined
  FROM per GROUP BY province_state, country_region
)
UNION ALL
SELECT * FROM (
  WITH v AS (SELECT row_number() OVER () AS rid, * FROM (SELECT *, count(*) AS n FROM recovered_global_edit GROUP BY ALL)),
  cells AS (
    SELECT rid, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM v)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  ),
  nulls AS (SELECT rid, count(*) FILTER (WHERE value IS NULL) AS null_cells FROM cells GROUP BY rid),
  falls AS (
    SELECT c.rid, count(*) AS falls FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
    WHERE c.value < p.value GROUP BY c.rid
  ),
  per AS (
    SELECT v.province_state, v.country_region, v.n, nulls.null_cells, coalesce(falls.falls, 0) AS falls
    FROM v JOIN nulls ON nulls.rid = v.rid LEFT JOIN falls ON falls.rid = v.rid
  )
  SELECT 'recovered_global_edit' AS "table", province_state AS province, country_region AS country,
         CAST(sum(n) AS BIGINT) AS copies, CAST(max(null_cells) AS INTEGER) AS null_cells,
         CAST(max(falls) AS INTEGER) AS falls, (country_region IS NULL OR count(*) > 1) AS quarantined
  FROM per GROUP BY province_state, country_region
)
