-- confirmedCases on 2021-05-02 per state, largest first (NULL totals last, then state with NULL last); first 20 ranks.
SELECT CAST(row_number() OVER (ORDER BY confirmedCases DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       state, confirmedCases
FROM (SELECT province_state AS state, CAST(sum(d2021_05_02) AS BIGINT) AS confirmedCases FROM confirmed_us GROUP BY province_state) AS totals
QUALIFY rank <= 20
ORDER BY rank
