-- uses: person_versions_by_run, person_listings
-- The person versions that were open from one run until the day before the next.
WITH runs AS (
    SELECT
        row_number() OVER (ORDER BY extract_date DESC) - 1 AS runs_ago,
        extract_date AS open_from,
        lead(extract_date - 1, 1, DATE '9999-12-31') OVER (ORDER BY extract_date) AS open_until
    FROM (SELECT DISTINCT extract_date FROM person_listings)
)
SELECT person_sk, fms_person_id, open_from, open_until
FROM person_versions_by_run
JOIN runs USING (runs_ago)
WHERE row_expiration_date = DATE '2999-12-31'
