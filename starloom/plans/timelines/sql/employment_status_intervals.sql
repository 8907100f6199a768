-- uses: employment_events
WITH intervals AS (
    SELECT
        employeeid,
        (row_number() OVER in_order)::INTEGER AS emp_rank,
        status,
        start_time,
        coalesce(
            lead(start_time) OVER in_order,
            CASE
                WHEN status = 'separation' THEN start_time
                WHEN status IN ('hire', 'active') THEN TIMESTAMP '2020-02-06'
            END
        ) AS end_time,
        (start_time - INTERVAL 1 MICROSECOND)::DATE + 1 AS first_midnight
    FROM employment_events
    WHERE start_time BETWEEN TIMESTAMP '1988-01-01' AND TIMESTAMP '2020-02-06'
    WINDOW in_order AS (PARTITION BY employeeid ORDER BY start_time, status DESC)
)
SELECT
    * EXCLUDE (first_midnight),
    CASE WHEN first_midnight <= end_time THEN first_midnight END AS first_day,
    CASE WHEN first_midnight <= end_time THEN end_time::DATE END AS last_day
FROM intervals
