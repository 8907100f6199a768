-- uses: reported_incidents, load_dim_school, load_dim_incident_type
SELECT school_sk, incident_type_sk, createdon AS incident_date, description AS incident_desc
FROM reported_incidents
JOIN load_dim_school USING (school_number)
JOIN load_dim_incident_type ON lower(rtrim(incident_type_desc, ' ')) = incident_type
QUALIFY count(*) OVER (PARTITION BY school_sk, incident_type_sk, createdon) = 1
