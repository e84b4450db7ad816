-- Per country in all three global series, the three outcome ratios as printed text, ranked by the deaths/confirmed text.
WITH c AS (SELECT country_region AS country, sum(d2021_05_02) AS confirmedCases FROM confirmed_global GROUP BY 1),
     d AS (SELECT country_region AS country, sum(d2021_05_02) AS deaths FROM deaths_global GROUP BY 1),
     r AS (SELECT country_region AS country, sum(d2021_05_02) AS recoveredPeople FROM recovered_global_edit GROUP BY 1),
     j AS (SELECT c.country, confirmedCases, deaths, recoveredPeople FROM c JOIN d ON c.country = d.country JOIN r ON c.country = r.country),
     t AS (
       SELECT country,
              CASE WHEN deaths IS NULL OR confirmedCases IS NULL THEN NULL WHEN confirmedCases = 0 THEN '0' ELSE CASE WHEN length(CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR)) >= 9 THEN CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR) ELSE lpad(CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR), 9, ' ') END || '%' END AS "deaths/confirmed",
              CASE WHEN recoveredPeople IS NULL OR confirmedCases IS NULL THEN NULL WHEN confirmedCases = 0 THEN '0' ELSE CASE WHEN length(CAST(round(CAST(CAST((CAST(recoveredPeople AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR)) >= 9 THEN CAST(round(CAST(CAST((CAST(recoveredPeople AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR) ELSE lpad(CAST(round(CAST(CAST((CAST(recoveredPeople AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR), 9, ' ') END || '%' END AS "recovered/confirmed",
              CASE WHEN deaths IS NULL OR recoveredPeople IS NULL THEN NULL WHEN recoveredPeople = 0 THEN '0' ELSE CASE WHEN length(CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(recoveredPeople AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR)) >= 9 THEN CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(recoveredPeople AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR) ELSE lpad(CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(recoveredPeople AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR), 9, ' ') END || '%' END AS "deaths/recovered"
       FROM j
     )
SELECT CAST(row_number() OVER (ORDER BY "deaths/confirmed" DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, "deaths/confirmed", "recovered/confirmed", "deaths/recovered"
FROM t
QUALIFY rank <= 20
