WITH uses(source, key_value) AS (
    SELECT 'child_event.childid', childid FROM child_event
    UNION ALL SELECT 'child_transition.childid', childid FROM child_transition
    UNION ALL SELECT 'employee_event.employeeid', employeeid FROM employee_event
    UNION ALL SELECT 'school_statistic.schoolid', schoolid FROM school_statistic
)
SELECT source, key_value, count(*) AS estimated_rows, sum(count(*)) OVER (PARTITION BY source)::BIGINT AS total_rows
FROM uses
WHERE key_value IS NOT NULL
GROUP BY source, key_value
QUALIFY estimated_rows * 100 >= total_rows
