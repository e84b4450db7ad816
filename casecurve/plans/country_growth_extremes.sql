-- Per month-to-month period from 2020-04-01 to 2021-05-01, the 5 fastest (rates >= 0) and 5 slowest growing confirmed totals per country.
WITH cells AS (
  SELECT * FROM (SELECT country_region, d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01 FROM confirmed_global)
  UNPIVOT INCLUDE NULLS (v FOR name IN (d2020_04_01, d2020_05_01, d2020_06_01, d2020_07_01, d2020_08_01, d2020_09_01, d2020_10_01, d2020_11_01, d2020_12_01, d2021_01_01, d2021_02_01, d2021_03_01, d2021_04_01, d2021_05_01))
),
totals AS (
  SELECT country_region AS country, CAST(strptime(name, 'd%Y_%m_%d') AS DATE) AS day, CAST(sum(v) AS BIGINT) AS total
  FROM cells GROUP BY 1, 2
),
growth AS (
  SELECT a.country, a.day AS period_start, b.day AS period_end,
         strftime(a.day, '%b') || '_' || strftime(b.day, '%b%y') AS period,
         CASE WHEN a.total IS NULL OR b.total IS NULL THEN NULL
              WHEN a.total = 0 THEN 0.0
              ELSE (CAST(b.total AS DOUBLE) - CAST(a.total AS DOUBLE)) / abs(CAST(a.total AS DOUBLE)) * 100.0 END AS growth_pct
  FROM totals a JOIN totals b ON a.country IS NOT DISTINCT FROM b.country AND b.day = CAST(a.day + INTERVAL 1 MONTH AS DATE)
),
ranked AS (
  SELECT period_start, period, 'max' AS direction, country, growth_pct,
         row_number() OVER (PARTITION BY period_start ORDER BY growth_pct DESC, country ASC NULLS LAST) AS rank
  FROM growth WHERE growth_pct IS NOT NULL AND growth_pct >= 0
  UNION ALL
  SELECT period_start, period, 'min' AS direction, country, growth_pct,
         row_number() OVER (PARTITION BY period_start ORDER BY growth_pct ASC, country ASC NULLS LAST) AS rank
  FROM growth WHERE growth_pct IS NOT NULL
)
SELECT period_start, period, direction, CAST(rank AS INTEGER) AS rank, country, growth_pct
FROM ranked WHERE rank <= 5
ORDER BY period_start, direction, rank
