SELECT DISTINCT id AS employeeid, schoolid AS school_id, lower(rtrim(jobtitle, ' ')) AS job_title
FROM employee_extract
WHERE extract_date = (SELECT max(extract_date) FROM employee_extract)
