-- Per state in both county series, deaths per confirmed case on 2021-05-02 as printed text, ranked by that text.
WITH c AS (SELECT province_state AS state, CAST(sum(d2021_05_02) AS BIGINT) AS confirmedCases FROM confirmed_us GROUP BY 1),
     d AS (SELECT province_state AS state, CAST(sum(d2021_05_02) AS BIGINT) AS deaths FROM deaths_us GROUP BY 1),
     t AS (
       SELECT c.state, confirmedCases, deaths,
              CASE WHEN deaths IS NULL OR confirmedCases IS NULL THEN NULL WHEN confirmedCases = 0 THEN '0' ELSE CASE WHEN length(CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR)) >= 9 THEN CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR) ELSE lpad(CAST(round(CAST(CAST((CAST(deaths AS DOUBLE) / CAST(confirmedCases AS DOUBLE) * 100.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS VARCHAR), 9, ' ') END || '%' END AS "deaths/confirmed"
       FROM c JOIN d ON c.state = d.state
     )
SELECT CAST(row_number() OVER (ORDER BY "deaths/confirmed" DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       state, confirmedCases, deaths, "deaths/confirmed"
FROM t
QUALIFY rank <= 20
