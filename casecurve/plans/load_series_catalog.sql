-- The six wide series under the names the reports use, with row counts and day ranges.
SELECT 'confirmed' AS dataset, (SELECT count(*) FROM confirmed_global) AS rows,
       CAST(count(*) AS INTEGER) AS day_columns, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(try_strptime(column_name, 'd%Y_%m_%d') AS DATE) AS day FROM (DESCRIBE confirmed_global)
      WHERE regexp_full_match(column_name, 'd[0-9]{4}_[0-9]{2}_[0-9]{2}')) WHERE day IS NOT NULL
UNION ALL
SELECT 'confirmed_US' AS dataset, (SELECT count(*) FROM confirmed_us) AS rows,
       CAST(count(*) AS INTEGER) AS day_columns, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(try_strptime(column_name, 'd%Y_%m_%d') AS DATE) AS day FROM (DESCRIBE confirmed_us)
      WHERE regexp_full_match(column_name, 'd[0-9]{4}_[0-9]{2}_[0-9]{2}')) WHERE day IS NOT NULL
UNION ALL
SELECT 'deaths' AS dataset, (SELECT count(*) FROM deaths_global) AS rows,
       CAST(count(*) AS INTEGER) AS day_columns, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(try_strptime(column_name, 'd%Y_%m_%d') AS DATE) AS day FROM (DESCRIBE deaths_global)
      WHERE regexp_full_match(column_name, 'd[0-9]{4}_[0-9]{2}_[0-9]{2}')) WHERE day IS NOT NULL
UNION ALL
SELECT 'deaths_US' AS dataset, (SELECT count(*) FROM deaths_us) AS rows,
       CAST(count(*) AS INTEGER) AS day_columns, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(try_strptime(column_name, 'd%Y_%m_%d') AS DATE) AS day FROM (DESCRIBE deaths_us)
      WHERE regexp_full_match(column_name, 'd[0-9]{4}_[0-9]{2}_[0-9]{2}')) WHERE day IS NOT NULL
UNION ALL
SELECT 'recovered' AS dataset, (SELECT count(*) FROM recovered_global) AS rows,
       CAST(count(*) AS INTEGER) AS day_columns, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(try_strptime(column_name, 'd%Y_%m_%d') AS DATE) AS day FROM (DESCRIBE recovered_global)
      WHERE regexp_full_match(column_name, 'd[0-9]{4}_[0-9]{2}_[0-9]{2}')) WHERE day IS NOT NULL
UNION ALL
SELECT 'recovered_edit' AS dataset, (SELECT count(*) FROM recovered_global_edit) AS rows,
       CAST(count(*) AS INTEGER) AS day_columns, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(try_strptime(column_name, 'd%Y_%m_%d') AS DATE) AS day FROM (DESCRIBE recovered_global_edit)
      WHERE regexp_full_match(column_name, 'd[0-9]{4}_[0-9]{2}_[0-9]{2}')) WHERE day IS NOT NULL
