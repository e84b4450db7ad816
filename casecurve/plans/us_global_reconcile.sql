-- Day by day, the county series summed over its country against that country's global confirmed total.
WITH us AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(value) AS BIGINT) AS county_sum
  FROM (SELECT country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  GROUP BY 1, 2
),
world AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(value) AS BIGINT) AS global_sum
  FROM (SELECT country_region, COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IN (SELECT country_region FROM confirmed_us))
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  GROUP BY 1, 2
)
SELECT us.country, us.day, us.county_sum, world.global_sum, us.county_sum - world.global_sum AS difference
FROM us LEFT JOIN world ON world.country = us.country AND world.day = us.day
