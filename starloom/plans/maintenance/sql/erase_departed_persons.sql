-- uses: load_dim_person
SELECT
    person_sk,
    fms_person_id,
    CASE WHEN NOT erased THEN first_name END AS first_name,
    CASE WHEN NOT erased THEN last_name END AS last_name,
    CASE WHEN NOT erased THEN date_of_birth END AS date_of_birth,
    row_effective_date,
    row_expiration_date,
    erased
FROM (
    SELECT *, fms_person_id NOT IN (
        SELECT id FROM person_extract WHERE extract_date = (SELECT max(extract_date) FROM person_extract)
    ) AS erased
    FROM load_dim_person
)
