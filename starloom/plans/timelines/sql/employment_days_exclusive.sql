-- uses: employment_events, calendar
WITH intervals AS (
    SELECT
        *,
        coalesce(
            lead(start_time) OVER (PARTITION BY employeeid ORDER BY start_time, status) - INTERVAL 1 MICROSECOND,
            CASE
                WHEN status = 'separation' THEN start_time
                WHEN status IN ('hire', 'active') THEN TIMESTAMP '2020-02-06'
            END
        ) AS end_time
    FROM (SELECT DISTINCT * FROM employment_events)
    WHERE start_time BETWEEN TIMESTAMP '1988-01-01' AND TIMESTAMP '2020-02-06'
)
SELECT employeeid, day AS status_date, status
FROM intervals
JOIN (SELECT day FROM calendar WHERE year(day) >= 2018) ON day::TIMESTAMP BETWEEN start_time AND end_time
