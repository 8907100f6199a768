-- uses: employment_events, calendar
WITH batches(batch_sk, run_time) AS (VALUES (0::BIGINT, TIMESTAMP '2019-06-15'), (1, TIMESTAMP '2020-02-06')),
intervals AS (
    SELECT
        *,
        coalesce(
            lead(start_time) OVER (PARTITION BY batch_sk, employeeid ORDER BY start_time, status DESC),
            CASE WHEN status = 'separation' THEN start_time WHEN status IN ('hire', 'active') THEN run_time END
        ) AS end_time
    FROM employment_events
    JOIN batches ON start_time BETWEEN TIMESTAMP '1988-01-01' AND run_time
)
SELECT
    date_trunc('month', day)::DATE AS month,
    status,
    count(DISTINCT (employeeid, day)) AS employee_days,
    count(DISTINCT employeeid) AS employees,
    batch_sk
FROM intervals
JOIN (SELECT day FROM calendar WHERE year(day) >= 2018) ON day::TIMESTAMP BETWEEN start_time AND end_time
WHERE batch_sk = (day BETWEEN DATE '2019-05-01' AND DATE '2019-09-30')::INTEGER
GROUP BY ALL
