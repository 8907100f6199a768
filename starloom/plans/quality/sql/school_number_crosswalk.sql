-- uses: present_schools, parsed_numbers
WITH mentions(origin, id, spelling) AS (
    SELECT 'school', school_id, number FROM present_schools WHERE NOT istestschool
    UNION SELECT 'incident', incidentid, accountnumber FROM incident
    UNION SELECT 'review', review_id, school_number FROM review
)
SELECT
    school_number,
    count(*) FILTER (origin = 'school') AS schools,
    count(*) FILTER (origin = 'incident') AS incidents,
    count(*) FILTER (origin = 'review') AS reviews,
    count(DISTINCT spelling) AS spellings,
    CASE schools WHEN 0 THEN 'unknown' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
    CASE WHEN schools = 1 THEN max(id) FILTER (origin = 'school') END AS school_id
FROM mentions
JOIN parsed_numbers USING (spelling)
GROUP BY school_number
