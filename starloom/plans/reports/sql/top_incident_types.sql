-- uses: reported_incidents
SELECT
    school_number,
    year,
    row_number() OVER (PARTITION BY school_number, year ORDER BY count(*) DESC, incident_type)::INTEGER AS position,
    incident_type,
    count(*) AS incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY school_number, year) AS share
FROM (SELECT *, year(day)::INTEGER AS year FROM reported_incidents)
WHERE incident_type IS NOT NULL
GROUP BY school_number, year, incident_type
QUALIFY position <= 3
