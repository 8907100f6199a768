-- uses: cases, load_dim_school, load_dim_incident_type
SELECT
    incidentid,
    coalesce(max(school.school_sk) FILTER (day BETWEEN row_effective_date AND row_expiration_date), -1) AS school_sk,
    coalesce(max(school.school_sk) FILTER (row_expiration_date = DATE '2999-12-31'), -1) AS current_school_sk,
    coalesce(max(kind.incident_type_sk), -1) AS incident_type_sk,
    createdon AS incident_date,
    count(school.school_sk) AS matching_versions
FROM cases
LEFT JOIN load_dim_school AS school USING (school_number)
LEFT JOIN load_dim_incident_type AS kind ON lower(rtrim(incident_type_desc, ' ')) = incident_type
WHERE in_window
GROUP BY incidentid, createdon
