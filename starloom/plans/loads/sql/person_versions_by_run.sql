-- uses: person_listings
-- The person dimension as each run (seen_after) left it.
-- "walk" follows an id from run to run and notes in open_since which run opened its open version.
WITH RECURSIVE runs AS (SELECT DISTINCT run, extract_date FROM person_listings),
offered AS (
    SELECT *, coalesce(length(givenname) > 100 OR length(familyname) > 100, false) AS refused FROM person_listings
),
walk(id, run, open_since, is_absent) AS (
    SELECT id, min(run), min(run), false FROM offered WHERE NOT refused GROUP BY id
    UNION ALL
    SELECT
        walk.id,
        runs.run,
        CASE
            WHEN fresh.id IS NULL THEN NULL
            WHEN NOT fresh.refused
                AND (fresh.given <> kept.given OR fresh.family <> kept.family OR fresh.born <> kept.born) THEN runs.run
            ELSE open_since
        END,
        fresh.id IS NULL
    FROM walk
    JOIN runs ON runs.run = walk.run + 1
    LEFT JOIN offered AS fresh ON fresh.id = walk.id AND fresh.run = runs.run
    LEFT JOIN offered AS kept ON kept.id = walk.id AND kept.run = open_since
),
versions AS (
    SELECT
        row_number() OVER (ORDER BY run, id) - 1 AS person_sk,
        offered.*,
        run = min(run) OVER (PARTITION BY id) AS is_first,
        lead(run) OVER (PARTITION BY id ORDER BY run) AS replaced_in
    FROM walk
    JOIN offered USING (id, run)
    WHERE open_since = run
),
states AS (
    SELECT
        versions.*,
        runs.run AS seen_after,
        coalesce(
            (SELECT max(walk.run) FROM walk WHERE walk.id = versions.id AND is_absent AND walk.run <= runs.run),
            CASE WHEN replaced_in <= runs.run THEN replaced_in END
        ) AS ended_in
    FROM versions
    JOIN runs ON runs.run >= versions.run
)
SELECT
    (SELECT max(run) FROM runs) - seen_after AS runs_ago,
    person_sk,
    id AS fms_person_id,
    givenname AS first_name,
    familyname AS last_name,
    born::TIMESTAMP AS date_of_birth,
    CASE WHEN is_first THEN DATE '1900-01-01' ELSE states.extract_date END AS row_effective_date,
    coalesce(ending.extract_date - 1, DATE '2999-12-31') AS row_expiration_date,
    states.run AS insert_batch_sk,
    coalesce(ended_in, -1) AS update_batch_sk
FROM states
LEFT JOIN runs AS ending ON ending.run = ended_in
