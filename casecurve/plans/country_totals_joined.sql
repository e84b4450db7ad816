-- Confirmed, deaths and recovered totals on 2021-05-02 for countries named exactly alike in all three series.
WITH c AS (SELECT country_region AS country, CAST(sum(d2021_05_02) AS BIGINT) AS confirmedCases FROM confirmed_global GROUP BY 1),
     d AS (SELECT country_region AS country, CAST(sum(d2021_05_02) AS BIGINT) AS deaths FROM deaths_global GROUP BY 1),
     r AS (SELECT country_region AS country, CAST(sum(d2021_05_02) AS BIGINT) AS recoveredPeople FROM recovered_global_edit GROUP BY 1)
SELECT c.country, c.confirmedCases, d.deaths, r.recoveredPeople
FROM c JOIN d ON c.country = d.country JOIN r ON c.country = r.country
