-- uses: enrollment_events, calendar
-- Both snapshots are built from scratch, each named after what a row found only there means.
WITH builds AS (
    SELECT 'insert' AS build, * FROM enrollment_events
    UNION ALL
    SELECT 'delete', * FROM enrollment_events WHERE NOT is_logged OR recordedon < TIMESTAMP '2019-12-01'
),
intervals AS (
    SELECT
        build, childid, status, program,
        day AS start_date,
        coalesce(
            lead(day) OVER (PARTITION BY build, childid ORDER BY day, is_logged, id, program),
            CASE
                WHEN status IN ('deactivation', 'graduation') THEN day
                WHEN status IN ('registration', 'enrollment') THEN DATE '2020-02-06'
            END
        ) AS end_date
    FROM builds
)
SELECT childid, status, program, day AS status_date, min(build) AS change
FROM intervals
JOIN (SELECT day FROM calendar WHERE year(day) = 2019) ON day BETWEEN start_date AND end_date
GROUP BY ALL
HAVING min(build) = max(build)
