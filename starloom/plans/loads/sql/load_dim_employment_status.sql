SELECT row_number() OVER (ORDER BY label) - 1 AS employment_status_sk, min(type) AS employment_status_desc
FROM (SELECT type, lower(rtrim(type, ' ')) AS label FROM employee_event)
WHERE length(type) <= 50 AND label <> 'default employment status'
GROUP BY label
UNION ALL
SELECT -1, 'DEFAULT EMPLOYMENT STATUS'
