-- One row per country (the NULL country included) with its month-over-month confirmed growth in each period as a column.
WITH cells AS (
  SELECT * FROM (SELECT country_region, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01 FROM confirmed_global)
  UNPIVOT INCLUDE NULLS (v FOR name IN (d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01))
),
totals AS (SELECT country_region AS k, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(v) AS BIGINT) AS total FROM cells GROUP BY 1, 2),
growth AS (
  SELECT a.k, a.day AS period_start, CASE WHEN a.total IS NULL OR b.total IS NULL THEN NULL
              WHEN a.total = 0 THEN 0.0
              ELSE (CAST(b.total AS DOUBLE) - CAST(a.total AS DOUBLE)) / abs(CAST(a.total AS DOUBLE)) * 100.0 END AS growth_pct
  FROM totals a JOIN totals b ON a.k IS NOT DISTINCT FROM b.k AND b.day = CAST(a.day + INTERVAL 1 MONTH AS DATE)
)
SELECT k AS country,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-04-01') AS Apr_May20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-05-01') AS May_Jun20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-06-01') AS Jun_Jul20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-07-01') AS Jul_Aug20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-08-01') AS Aug_Sep20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-09-01') AS Sep_Oct20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-10-01') AS Oct_Nov20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-11-01') AS Nov_Dec20,
       max(growth_pct) FILTER (WHERE period_start = DATE '2020-12-01') AS Dec_Jan21,
       max(growth_pct) FILTER (WHERE period_start = DATE '2021-01-01') AS Jan_Feb21,
       max(growth_pct) FILTER (WHERE period_start = DATE '2021-02-01') AS Feb_Mar21,
       max(growth_pct) FILTER (WHERE period_start = DATE '2021-03-01') AS Mar_Apr21,
       max(growth_pct) FILTER (WHERE period_start = DATE '2021-04-01') AS Apr_May21
FROM growth GROUP BY k
