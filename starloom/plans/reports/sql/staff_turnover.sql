-- uses: present_employees, employment_events, employment_days
WITH movements AS (
    SELECT
        school_id,
        year(start_time) AS year,
        count(DISTINCT employeeid) FILTER (status = 'hire') AS hired,
        count(DISTINCT employeeid) FILTER (status = 'separation') AS separated
    FROM employment_events
    JOIN present_employees USING (employeeid)
    GROUP BY ALL
),
presence AS (
    SELECT school_id, year(day) AS year, count(DISTINCT (employeeid, day)) AS days
    FROM employment_days
    JOIN present_employees USING (employeeid)
    WHERE status IN ('hire', 'active')
    GROUP BY ALL
)
SELECT
    school_id,
    year::INTEGER AS year,
    coalesce(hired, 0) AS hires,
    coalesce(separated, 0) AS separations,
    coalesce(days, 0) / 365 AS average_headcount,
    separations / nullif(average_headcount, 0) AS turnover
FROM (SELECT DISTINCT school_id, unnest([2018, 2019]) AS year FROM present_employees WHERE school_id IS NOT NULL)
LEFT JOIN movements USING (school_id, year)
LEFT JOIN presence USING (school_id, year)
