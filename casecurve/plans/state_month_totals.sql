-- Each state's confirmed running total at the 16 month starts from 2020-02-01 to 2021-05-01.
WITH cells AS (
  SELECT * FROM (SELECT province_state, d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01 FROM confirmed_us)
  UNPIVOT INCLUDE NULLS (v FOR name IN (d2020_02_01, d2020_03_01, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01))
),
totals AS (
  SELECT province_state AS state, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(v) AS BIGINT) AS total
  FROM cells GROUP BY 1, 2
)
SELECT state, day, total FROM totals
