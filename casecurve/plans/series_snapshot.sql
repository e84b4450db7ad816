-- Province, country and the 2021-05-02 running total of every global confirmed row.
SELECT province_state AS province, country_region AS country, d2021_05_02 AS value FROM confirmed_global
