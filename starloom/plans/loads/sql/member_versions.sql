-- uses: parsed_numbers, open_persons, school_versions
-- The child and employee dimensions, which follow the same rules, told apart by role.
WITH RECURSIVE listings AS (
    SELECT 'child' AS role, id, extract_date, schoolid, isdropinonly, NULL::VARCHAR AS jobtitle FROM child_extract
    UNION
    SELECT 'employee', id, extract_date, schoolid, NULL, jobtitle FROM employee_extract
),
runs AS (
    SELECT DISTINCT role, extract_date, dense_rank() OVER (PARTITION BY role ORDER BY extract_date) AS run
    FROM listings
),
numbers AS (
    SELECT DISTINCT id AS schoolid, extract_date, school_number
    FROM school_extract
    JOIN parsed_numbers ON spelling = number
),
offered AS (
    SELECT
        role, id, run, extract_date, isdropinonly, jobtitle, person_sk,
        max(school_sk) AS school_sk,
        count(*) > 1 OR coalesce(length(jobtitle) > 100, false) AS refused
    FROM listings
    JOIN runs USING (role, extract_date)
    JOIN numbers USING (schoolid, extract_date)
    JOIN open_persons AS person ON fms_person_id = id AND extract_date BETWEEN person.open_from AND person.open_until
    JOIN school_versions AS school
        ON school.school_number = numbers.school_number AND extract_date BETWEEN school.open_from AND school.open_until
    GROUP BY role, id, run, extract_date, isdropinonly, jobtitle, person_sk
),
walk(role, id, run, open_since, is_absent) AS (
    SELECT role, id, min(run), min(run), false FROM offered WHERE NOT refused GROUP BY role, id
    UNION ALL
    SELECT
        walk.role,
        walk.id,
        runs.run,
        CASE
            WHEN fresh.id IS NULL THEN NULL
            WHEN NOT fresh.refused AND (
                fresh.person_sk <> kept.person_sk OR fresh.school_sk <> kept.school_sk
                OR fresh.isdropinonly <> kept.isdropinonly
                OR lower(rtrim(fresh.jobtitle, ' ')) <> lower(rtrim(kept.jobtitle, ' '))
            ) THEN runs.run
            ELSE open_since
        END,
        fresh.id IS NULL
    FROM walk
    JOIN runs ON runs.role = walk.role AND runs.run = walk.run + 1
    LEFT JOIN offered AS fresh ON fresh.role = walk.role AND fresh.id = walk.id AND fresh.run = runs.run
    LEFT JOIN offered AS kept ON kept.role = walk.role AND kept.id = walk.id AND kept.run = open_since
),
absences AS (
    SELECT role, id, max(extract_date) AS last_absent
    FROM walk
    JOIN runs USING (role, run)
    WHERE is_absent
    GROUP BY ALL
)
SELECT
    role,
    row_number() OVER (PARTITION BY role ORDER BY run, id) - 1 AS member_sk,
    person_sk,
    school_sk,
    id,
    isdropinonly,
    jobtitle,
    CASE WHEN row_number() OVER history = 1 THEN DATE '1900-01-01' ELSE extract_date END AS row_effective_date,
    coalesce(last_absent - 1, lead(extract_date) OVER history - 1, DATE '2999-12-31') AS row_expiration_date
FROM walk
JOIN offered USING (role, id, run)
LEFT JOIN absences USING (role, id)
WHERE open_since = run
WINDOW history AS (PARTITION BY role, id ORDER BY run)
