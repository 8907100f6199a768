-- uses: parsed_numbers
-- Every CRM case once, with its parsed number and folded type, if it has them.
SELECT
    incident.*,
    createdon::DATE AS day,
    coalesce(createdon::DATE BETWEEN DATE '2006-01-01' AND DATE '2020-02-06', false) AS in_window,
    school_number,
    lower(rtrim(title, ' ')) AS incident_type
FROM (SELECT DISTINCT * FROM incident) AS incident
LEFT JOIN parsed_numbers ON spelling = accountnumber
LEFT JOIN incident_subject USING (subjectid)
