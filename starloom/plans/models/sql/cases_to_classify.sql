-- uses: cases
SELECT incidentid, incident_type AS known_type
FROM cases
WHERE description <> '' AND (incident_type IS NULL OR day IS NULL OR day >= DATE '2019-01-01')
