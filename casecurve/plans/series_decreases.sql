-- Every fall of a running total from one day to the next in the four global series; identical rows once.
SELECT * FROM (
  WITH r AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM confirmed_global)),
  cells AS (
    SELECT rid, province_state, country_region, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM r)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  )
  SELECT 'confirmed_global' AS "table", c.province_state AS province, c.country_region AS country, c.day,
         p.value AS previous, c.value, p.value - c.value AS "drop"
  FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
  WHERE c.value < p.value
)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM deaths_global)),
  cells AS (
    SELECT rid, province_state, country_region, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM r)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  )
  SELECT 'deaths_global' AS "table", c.province_state AS province, c.country_region AS country, c.day,
         p.value AS previous, c.value, p.value - c.value AS "drop"
  FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
  WHERE c.value < p.value
)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM recovered_global)),
  cells AS (
    SELECT rid, province_state, country_region, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM r)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  )
  SELECT 'recovered_global' AS "table", c.province_state AS province, c.country_region AS country, c.day,
         p.value AS previous, c.value, p.value - c.value AS "drop"
  FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
  WHERE c.value < p.value
)
UNION ALL
SELECT * FROM (
  WITH r AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM recovered_global_edit)),
  cells AS (
    SELECT rid, province_state, country_region, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, value
    FROM (SELECT rid, province_state, country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM r)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  )
  SELECT 'recovered_global_edit' AS "table", c.province_state AS province, c.country_region AS country, c.day,
         p.value AS previous, c.value, p.value - c.value AS "drop"
  FROM cells c JOIN cells p ON p.rid = c.rid AND p.day = c.day - 1
  WHERE c.value < p.value
)
