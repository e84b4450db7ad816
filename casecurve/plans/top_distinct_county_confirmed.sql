-- The 5 largest distinct county confirmed totals on 2021-05-02.
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM (SELECT DISTINCT d2021_05_02 AS value FROM confirmed_us WHERE d2021_05_02 IS NOT NULL) AS v
QUALIFY rank <= 5
ORDER BY rank
