WITH uses(source, spelling) AS (
    SELECT 'child_event.type', type FROM child_event
    UNION ALL SELECT 'employee_event.type', type FROM employee_event
    UNION ALL SELECT 'employee_extract.jobtitle', jobtitle FROM employee_extract
    UNION ALL SELECT 'school_extract.regionnumber', regionnumber FROM school_extract
    UNION ALL SELECT 'incident_subject.title', title FROM incident_subject
)
SELECT
    source,
    lower(rtrim(spelling, ' ')) AS label,
    count(*) AS spellings,
    sum(times)::BIGINT AS total_rows,
    min(spelling) AS stored_spelling,
    first(spelling ORDER BY times DESC, spelling) AS common_spelling,
    max(times) AS common_rows
FROM (SELECT source, spelling, count(*) AS times FROM uses WHERE spelling IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
