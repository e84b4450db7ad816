-- confirmedCases on 2021-05-02 per country, largest first (NULL totals last, then country with NULL last); first 20 ranks.
SELECT CAST(row_number() OVER (ORDER BY confirmedCases DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, confirmedCases
FROM (SELECT country_region AS country, CAST(sum(d2021_05_02) AS BIGINT) AS confirmedCases FROM confirmed_global GROUP BY country_region) AS totals
QUALIFY rank <= 20
ORDER BY rank
