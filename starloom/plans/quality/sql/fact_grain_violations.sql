-- uses: reported_incidents, quality_visits
SELECT
    fact, school_number, label, key_time,
    count(*) AS records,
    min(id) AS first_id,
    max(id) AS last_id,
    rank() OVER (PARTITION BY fact ORDER BY count(*) DESC) AS severity_rank
FROM (
    SELECT 'incident', school_number, incident_type, createdon, incidentid
    FROM reported_incidents
    WHERE incident_type IS NOT NULL
    UNION ALL
    SELECT 'site_visit', school_number, '', visit_date::TIMESTAMP, review_id FROM quality_visits
) AS claims(fact, school_number, label, key_time, id)
GROUP BY fact, school_number, label, key_time
HAVING count(*) > 1
