-- Deaths on 2021-05-02 per 100,000 residents, per state.
SELECT state, deaths, population,
       CASE WHEN population IS NULL OR population = 0 OR deaths IS NULL THEN NULL
            ELSE CAST(deaths AS DOUBLE) / CAST(population AS DOUBLE) * 100000.0 END AS per_100k
FROM (SELECT province_state AS state, CAST(sum(d2021_05_02) AS BIGINT) AS deaths,
             CAST(sum(population) AS BIGINT) AS population
      FROM deaths_us GROUP BY province_state) AS s
