SELECT
    row_number() OVER (ORDER BY label) - 1 AS incident_type_sk,
    min(title) AS incident_type_desc,
    NULL::VARCHAR AS incident_type_subtype_desc
FROM (SELECT title, lower(rtrim(title, ' ')) AS label FROM incident_subject)
WHERE length(title) <= 100 AND label <> 'default incident type'
GROUP BY label
UNION ALL
SELECT -1, 'DEFAULT INCIDENT TYPE', 'DEFAULT'
