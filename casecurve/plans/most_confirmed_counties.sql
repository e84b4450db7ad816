-- Units of the county series with the most confirmed cases on 2021-05-02; ties to the smaller uid.
SELECT CAST(row_number() OVER (ORDER BY d2021_05_02 DESC NULLS LAST, uid ASC) AS INTEGER) AS rank,
       uid, admin2 AS county, province_state AS state, d2021_05_02 AS confirmedCases
FROM confirmed_us
QUALIFY rank <= 20
ORDER BY rank
