-- uses: employment_events
SELECT
    employeeid,
    start_time AS event_time,
    status,
    lag(status) OVER in_order AS previous_status,
    CASE
        WHEN status = 'hire' AND previous_status = 'separation' AND lag(start_time) OVER in_order = start_time
            THEN 'instant_rehire'
        WHEN status <> 'hire' AND previous_status IS NULL THEN 'no_hire'
        WHEN status = 'hire' AND previous_status IN ('hire', 'active', 'leave') THEN 'double_hire'
        WHEN status <> 'hire' AND previous_status = 'separation' THEN 'after_separation'
    END AS anomaly
FROM (SELECT DISTINCT * FROM employment_events WHERE status IN ('hire', 'active', 'leave', 'separation'))
WINDOW in_order AS (PARTITION BY employeeid ORDER BY start_time, status DESC)
QUALIFY anomaly IS NOT NULL
