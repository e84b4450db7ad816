-- Each country's confirmed, deaths and recovered totals at the month starts, ranked by confirmed within the day.
WITH confirmed AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(v) AS BIGINT) AS confirmed
  FROM (SELECT * FROM (SELECT country_region, d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01 FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR name IN (d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01)))
  GROUP BY 1, 2
),
deaths AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(v) AS BIGINT) AS deaths
  FROM (SELECT * FROM (SELECT country_region, d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01 FROM deaths_global) UNPIVOT INCLUDE NULLS (v FOR name IN (d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01)))
  GROUP BY 1, 2
),
recovered AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(v) AS BIGINT) AS recovered
  FROM (SELECT * FROM (SELECT country_region, d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01 FROM recovered_global_edit) UNPIVOT INCLUDE NULLS (v FOR name IN (d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01)))
  GROUP BY 1, 2
)
SELECT c.country, c.day, c.confirmed, d.deaths, r.recovered,
       CAST(row_number() OVER (PARTITION BY c.day ORDER BY c.confirmed DESC NULLS LAST, c.country ASC NULLS LAST) AS INTEGER) AS confirmed_rank
FROM confirmed c
LEFT JOIN deaths d ON d.country IS NOT DISTINCT FROM c.country AND d.day = c.day
LEFT JOIN recovered r ON r.country IS NOT DISTINCT FROM c.country AND r.day = c.day
