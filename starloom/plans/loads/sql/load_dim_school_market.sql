WITH runs AS (
    SELECT DISTINCT extract_date, dense_rank() OVER (ORDER BY extract_date) - 1 AS run FROM school_extract
),
sightings AS (
    SELECT run, extract_date, lower(rtrim(regionnumber, ' ')) AS label, min(regionnumber) AS name
    FROM school_extract
    JOIN runs USING (extract_date)
    WHERE NOT istestschool AND coalesce(length(regionnumber), 0) <= 100
    GROUP BY ALL
),
added AS (
    SELECT *
    FROM sightings
    WHERE label IS DISTINCT FROM 'default school market'
    QUALIFY label IS NULL OR run = min(run) OVER (PARTITION BY label)
)
SELECT
    row_number() OVER (ORDER BY run, label NULLS FIRST) - 1 AS school_market_sk,
    name AS school_market_name,
    extract_date AS row_effective_date,
    extract_date AS row_expiration_date,
    run AS insert_batch_sk
FROM added
UNION ALL
SELECT -1, 'DEFAULT SCHOOL MARKET', DATE '1900-01-01', DATE '2999-12-31', -1
