-- uses: person_listings
WITH stretches AS (
    SELECT id, min(run) AS run, max(run) + 1 AS run_after
    FROM (
        SELECT *, run - row_number() OVER (PARTITION BY id, given, family, born ORDER BY run) AS island
        FROM person_listings
    )
    GROUP BY id, given, family, born, island
)
SELECT
    row_number() OVER (ORDER BY run, id) - 1 AS person_sk,
    id AS fms_person_id,
    givenname AS first_name,
    familyname AS last_name,
    born::TIMESTAMP AS date_of_birth,
    CASE WHEN run = min(run) OVER (PARTITION BY id) THEN DATE '1900-01-01' ELSE extract_date END AS row_effective_date,
    coalesce(date_after - 1, DATE '2999-12-31') AS row_expiration_date
FROM stretches
JOIN person_listings USING (id, run)
LEFT JOIN (SELECT DISTINCT run AS run_after, extract_date AS date_after FROM person_listings) USING (run_after)
