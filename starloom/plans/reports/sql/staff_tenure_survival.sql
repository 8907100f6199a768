-- uses: employment_events, present_employees
WITH events AS (
    SELECT employeeid, status, start_time::DATE AS day
    FROM employment_events
    WHERE start_time::DATE BETWEEN DATE '1988-01-01' AND DATE '2020-02-06'
),
hires AS (SELECT employeeid, min(day) AS hired FROM events WHERE status = 'hire' GROUP BY employeeid),
stints AS (
    SELECT job_title, hired, min(day) FILTER (status = 'separation' AND day >= hired) AS separated
    FROM hires
    JOIN events USING (employeeid)
    JOIN present_employees USING (employeeid)
    WHERE job_title IS NOT NULL
    GROUP BY employeeid, job_title, hired
),
steps AS (
    SELECT
        job_title,
        tenure_days,
        count(*) AS at_risk,
        count(*) FILTER (separated - hired = tenure_days) AS separations
    FROM (SELECT DISTINCT job_title, (separated - hired)::INTEGER AS tenure_days FROM stints)
    JOIN stints USING (job_title)
    WHERE coalesce(separated, DATE '2020-02-06') - hired >= tenure_days
    GROUP BY ALL
)
SELECT *, product(1 - separations / at_risk) OVER (PARTITION BY job_title ORDER BY tenure_days) AS survival
FROM steps
