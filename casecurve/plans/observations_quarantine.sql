-- Reports a report job cannot use, with the first reason that applies.
SELECT sno, raw_date, reason FROM (
  SELECT sno, observation_date AS raw_date,
         CASE WHEN (CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END) IS NULL THEN 'bad_date'
              WHEN country_region IS NULL THEN 'no_country'
              WHEN confirmed IS NULL AND deaths IS NULL AND recovered IS NULL THEN 'no_measures' END AS reason
  FROM daily_reports
) WHERE reason IS NOT NULL
