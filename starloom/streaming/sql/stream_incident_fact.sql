-- uses: reported_incidents, number_owners
SELECT incidentid, school_id, incident_type, createdon AS incident_date, description AS incident_desc
FROM reported_incidents
JOIN number_owners USING (school_number)
WHERE incident_type IS NOT NULL
