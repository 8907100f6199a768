WITH links(name, target, found) AS (
    SELECT 'child_extract.id', id::VARCHAR, (id, extract_date) IN (SELECT (id, extract_date) FROM person_extract)
    FROM child_extract
    UNION ALL
    SELECT 'employee_extract.id', id, (id, extract_date) IN (SELECT (id, extract_date) FROM person_extract)
    FROM employee_extract
    UNION ALL
    SELECT 'child_extract.schoolid', schoolid,
        (schoolid, extract_date) IN (SELECT (id, extract_date) FROM school_extract)
    FROM child_extract
    UNION ALL
    SELECT 'employee_extract.schoolid', schoolid,
        (schoolid, extract_date) IN (SELECT (id, extract_date) FROM school_extract)
    FROM employee_extract
    UNION ALL
    SELECT 'school_statistic.schoolid', schoolid, schoolid IN (SELECT id FROM school_extract) FROM school_statistic
    UNION ALL
    SELECT 'child_event.childid', childid, childid IN (SELECT id FROM child_extract) FROM child_event
    UNION ALL
    SELECT 'child_transition.childid', childid, childid IN (SELECT id FROM child_extract) FROM child_transition
    UNION ALL
    SELECT 'employee_event.employeeid', employeeid, employeeid IN (SELECT id FROM employee_extract) FROM employee_event
    UNION ALL
    SELECT 'incident.subjectid', subjectid, subjectid IN (SELECT subjectid FROM incident_subject) FROM incident
    UNION ALL
    SELECT 'review.form_id', form_id, form_id IN (SELECT form_id FROM review_form) FROM review
),
names AS (
    SELECT unnest([
        'child_extract.id', 'employee_extract.id', 'child_extract.schoolid', 'employee_extract.schoolid',
        'school_statistic.schoolid', 'child_event.childid', 'child_transition.childid', 'employee_event.employeeid',
        'incident.subjectid', 'review.form_id'
    ]) AS name
)
SELECT
    name AS reference,
    count(links.name) AS total_rows,
    count(links.name) FILTER (target IS NULL) AS null_rows,
    count(target) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT target) FILTER (NOT found) AS orphan_keys
FROM names
LEFT JOIN links USING (name)
GROUP BY name
