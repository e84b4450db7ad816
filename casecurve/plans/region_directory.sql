-- The regions of all feeds under their usual spelling, and which feeds have them.
WITH spelled AS (
  SELECT province_state AS province, country_region AS country, count(*) AS n, bool_or(feed = 1) AS a, bool_or(feed = 2) AS b,
         bool_or(feed = 3) AS c, bool_or(feed = 4) AS d, bool_or(feed = 5) AS e
  FROM (SELECT province_state, country_region, 1 AS feed FROM daily_reports
        UNION ALL SELECT province_state, country_region, 2 FROM confirmed_global
        UNION ALL SELECT province_state, country_region, 3 FROM deaths_global
        UNION ALL SELECT province_state, country_region, 4 FROM recovered_global
        UNION ALL SELECT province_state, country_region, 5 FROM recovered_global_edit)
  GROUP BY ALL
),
chosen AS (
  SELECT *, first(province) OVER w AS best_province, first(country) OVER w AS best_country FROM spelled
  WINDOW w AS (PARTITION BY upper(trim(nfc_normalize(province))), upper(trim(nfc_normalize(country))) ORDER BY n DESC, country, province)
)
SELECT best_province AS province, best_country AS country, count(*) AS spellings, bool_or(a) AS in_reports, bool_or(b) AS in_confirmed,
       bool_or(c) AS in_deaths, bool_or(d) AS in_recovered, bool_or(e) AS in_recovered_edit
FROM chosen GROUP BY ALL
