-- Both histories are built from scratch: "early" without the second-newest extract, and "final" with it.
WITH listings AS (
    SELECT DISTINCT
        *,
        lower(rtrim(jobtitle, ' ')) AS title,
        dense_rank() OVER (ORDER BY extract_date DESC) = 2 AS is_late
    FROM employee_extract
),
applied AS (
    SELECT *, dense_rank() OVER (PARTITION BY build ORDER BY extract_date) AS run
    FROM (SELECT 'final' AS build, * FROM listings UNION ALL SELECT 'early', * FROM listings WHERE NOT is_late)
),
stretches AS (
    SELECT build, id, min(run) AS run, max(run) + 1 AS run_after
    FROM (
        SELECT *, run - row_number() OVER (PARTITION BY build, id, schoolid, title ORDER BY run) AS island
        FROM applied
    )
    GROUP BY build, id, schoolid, title, island
),
versions AS (
    SELECT
        build, id, schoolid, jobtitle,
        extract_date AS valid_from,
        coalesce(date_after - 1, DATE '2999-12-31') AS valid_to
    FROM stretches
    JOIN applied USING (build, id, run)
    LEFT JOIN (SELECT DISTINCT build, run AS run_after, extract_date AS date_after FROM applied)
        USING (build, run_after)
),
early AS (
    SELECT id, valid_from, row_number() OVER (ORDER BY valid_from, id) - 1 AS sk
    FROM versions
    WHERE build = 'early'
)
SELECT
    coalesce(
        sk,
        (SELECT count(*) FROM early) + row_number() OVER (PARTITION BY sk ORDER BY versions.valid_from, versions.id) - 1
    ) AS employee_sk,
    versions.* EXCLUDE (build),
    sk IS NULL AS added
FROM versions
LEFT JOIN early ON early.id = versions.id AND early.valid_from BETWEEN versions.valid_from AND valid_to
WHERE build = 'final'
