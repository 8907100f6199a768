-- uses: logged_events
SELECT
    childid,
    status,
    day AS status_date,
    id AS event_id,
    coalesce(last_value(program IGNORE NULLS) OVER in_order, -1) AS program,
    status IN ('registration', 'enrollment') AS is_active
FROM logged_events
WHERE day <= DATE '2020-02-06'
WINDOW in_order AS (PARTITION BY childid ORDER BY day, id)
QUALIFY lead(id) OVER in_order IS NULL
