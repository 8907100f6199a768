-- uses: person_history_corrected
SELECT
    fms_person_id AS id,
    row_number() OVER (PARTITION BY fms_person_id ORDER BY row_effective_date)::INTEGER AS version_number,
    person_sk,
    first_name,
    last_name,
    date_of_birth::DATE AS birth_day,
    row_effective_date,
    row_expiration_date
FROM person_history_corrected
