SELECT row_number() OVER (ORDER BY label DESC) - 1 AS enrollment_status_sk, min(type) AS enrollment_status_desc
FROM (SELECT type, lower(rtrim(type, ' ')) AS label FROM child_event)
WHERE length(type) <= 50 AND label <> 'default enrollment status'
GROUP BY label
UNION ALL
SELECT -1, 'DEFAULT ENROLLMENT STATUS'
