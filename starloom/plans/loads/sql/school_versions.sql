-- uses: parsed_numbers, load_dim_school_market
-- The school dimension, plus the days on which each version really was the open one.
WITH RECURSIVE runs AS (
    SELECT DISTINCT extract_date, dense_rank() OVER (ORDER BY extract_date) AS run FROM school_extract
),
present AS (
    SELECT
        id,
        run,
        extract_date,
        school_number,
        name,
        school_market_sk,
        opened::DATE AS opening_date,
        try_cast(round(coalesce(ftecapacity, 0), 2) AS DECIMAL(6, 2)) AS capacity,
        region,
        postalcode
    FROM school_extract
    JOIN runs USING (extract_date)
    JOIN load_dim_school_market
        ON lower(rtrim(school_market_name, ' ')) = lower(rtrim(regionnumber, ' '))
        AND row_effective_date <= extract_date
    LEFT JOIN parsed_numbers ON spelling = number
    LEFT JOIN school_statistic ON schoolid = id AND calculationdate::DATE <= extract_date
    WHERE NOT istestschool
    QUALIFY row_number() OVER (PARTITION BY id, run ORDER BY calculationdate DESC, ftecapacity DESC NULLS LAST) = 1
),
offered AS (
    SELECT
        *,
        (school_number, lower(rtrim(name, ' ')), school_market_sk, capacity, lower(rtrim(region, ' ')),
            lower(rtrim(postalcode, ' '))) AS never_null,
        school_number IS NULL OR capacity IS NULL
            OR NOT coalesce(length(name) <= 50 AND length(region) <= 2 AND length(postalcode) <= 5, false) AS refused
    FROM present
),
walk(id, run, open_since, is_absent) AS (
    SELECT id, min(run), min(run), false FROM offered WHERE NOT refused GROUP BY id
    UNION ALL
    SELECT
        walk.id,
        runs.run,
        CASE
            WHEN fresh.id IS NULL OR open_since IS NULL THEN NULL
            WHEN NOT fresh.refused
                AND (fresh.never_null <> kept.never_null OR fresh.opening_date <> kept.opening_date) THEN runs.run
            ELSE open_since
        END,
        fresh.id IS NULL
    FROM walk
    JOIN runs ON runs.run = walk.run + 1
    LEFT JOIN offered AS fresh ON fresh.id = walk.id AND fresh.run = runs.run
    LEFT JOIN offered AS kept ON kept.id = walk.id AND kept.run = open_since
),
dated AS (SELECT * FROM walk JOIN runs USING (run))
SELECT
    row_number() OVER (ORDER BY version.run, version.id) - 1 AS school_sk,
    school_number,
    name AS school_name,
    version.id AS fms_school_id,
    school_market_sk,
    opening_date,
    capacity,
    region AS state_code,
    postalcode AS zip_code,
    version.extract_date AS open_from,
    (
        SELECT coalesce(min(extract_date) - 1, DATE '2999-12-31')
        FROM dated
        WHERE id = version.id AND run > version.run AND open_since IS DISTINCT FROM version.run
    ) AS open_until,
    version.run = min(version.run) OVER (PARTITION BY version.id) AS is_first,
    (SELECT max(extract_date) FROM dated WHERE id = version.id AND is_absent) AS last_absent
FROM offered AS version
JOIN walk ON walk.id = version.id AND walk.run = version.run AND walk.open_since = version.run
