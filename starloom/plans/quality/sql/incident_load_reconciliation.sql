-- uses: cases, load_dim_school, load_dim_incident_type, load_incident_fact
WITH outcomes AS (
    SELECT
        CASE
            WHEN NOT in_window THEN 'out_of_window'
            WHEN school_number IS NULL THEN 'bad_number'
            WHEN school_number NOT IN (SELECT school_number FROM load_dim_school) THEN 'no_school'
            WHEN incident_type_sk IS NULL THEN 'no_type'
            WHEN count(*) OVER (PARTITION BY school_number, incident_type_sk, createdon) > 1 THEN 'key_clash'
            ELSE 'loaded'
        END AS outcome
    FROM cases
    LEFT JOIN load_dim_incident_type ON lower(rtrim(incident_type_desc, ' ')) = incident_type
    UNION ALL
    SELECT 'repeat' FROM incident QUALIFY row_number() OVER (PARTITION BY incidentid) > 1
)
SELECT
    outcome,
    count(outcomes.outcome) AS source_rows,
    CASE WHEN outcome = 'loaded' THEN (SELECT count(*) FROM load_incident_fact) ELSE 0 END AS fact_rows
FROM (
    SELECT unnest(['repeat', 'out_of_window', 'bad_number', 'no_school', 'no_type', 'key_clash', 'loaded']) AS outcome
)
LEFT JOIN outcomes USING (outcome)
GROUP BY outcome
