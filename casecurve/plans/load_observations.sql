-- Every report with observation_date read strictly as MM/dd/yyyy (NULL otherwise).
SELECT sno, CASE WHEN regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) END AS observation_date, province_state, country_region, last_update, confirmed, deaths, recovered
FROM daily_reports
