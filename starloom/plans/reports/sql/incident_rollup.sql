-- uses: reported_incidents, number_owners
SELECT
    (3 - grouping(market) - grouping(incident_type) - grouping(year))::INTEGER AS level,
    market,
    incident_type,
    year,
    count(*) AS incidents,
    count(DISTINCT school_number) AS schools
FROM (SELECT *, year(day)::INTEGER AS year FROM reported_incidents)
JOIN number_owners USING (school_number)
WHERE market IS NOT NULL AND incident_type IS NOT NULL
GROUP BY ROLLUP (market, incident_type, year)
