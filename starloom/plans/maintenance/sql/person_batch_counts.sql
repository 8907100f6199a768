-- uses: person_versions_by_run, person_listings
-- What the audit table shows after loading the person dimension, apart from the clock times.
WITH runs AS (SELECT DISTINCT run, max(run) OVER () - run AS runs_ago FROM person_listings)
SELECT
    runs.run AS batch_sk,
    'LOAD: DIM_PERSON' AS batch_desc,
    'S' AS status_code,
    count(*) FILTER (insert_batch_sk = runs.run AND row_effective_date = DATE '1900-01-01') AS row_insert_count,
    count(*) FILTER (insert_batch_sk = runs.run AND row_effective_date > DATE '1900-01-01') AS row_update_count,
    count(person_sk) FILTER (listed.id IS NULL) AS row_delete_count
FROM runs
LEFT JOIN person_versions_by_run USING (runs_ago)
LEFT JOIN person_listings AS listed ON listed.id = fms_person_id AND listed.run = runs.run
GROUP BY runs.run
UNION ALL
SELECT -1, 'DEFAULT BATCH', 'S', 0, 0, 0
ORDER BY batch_sk DESC
LIMIT 10
