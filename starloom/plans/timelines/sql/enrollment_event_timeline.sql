-- uses: enrollment_events
SELECT
    childid,
    row_number() OVER (PARTITION BY childid ORDER BY day, is_logged, id, program)::INTEGER AS row_rank,
    id AS event_id,
    status,
    day AS event_date,
    program
FROM enrollment_events
