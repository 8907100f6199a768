-- uses: parsed_numbers
WITH limits(table_name, column_name, is_required, max_length, is_number) AS (
    VALUES
        ('school_extract', 'number', true, NULL, true),
        ('school_extract', 'name', true, 50, false),
        ('school_extract', 'regionnumber', false, 100, false),
        ('school_extract', 'region', true, 2, false),
        ('school_extract', 'postalcode', true, 5, false),
        ('person_extract', 'givenname', false, 100, false),
        ('person_extract', 'familyname', false, 100, false),
        ('employee_extract', 'jobtitle', false, 100, false),
        ('school_statistic', 'ftecapacity', false, NULL, false),
        ('child_event', 'childid', true, NULL, false),
        ('child_event', 'type', true, 25, false),
        ('child_transition', 'childid', true, NULL, false),
        ('child_transition', 'actualtransitiondate', true, NULL, false),
        ('employee_event', 'type', true, 50, false),
        ('incident', 'accountnumber', false, NULL, true),
        ('review', 'school_number', false, NULL, true)
),
cells(table_name, column_name, cell) AS (
    SELECT 'school_extract', 'number', number FROM school_extract
    UNION ALL SELECT 'school_extract', 'name', name FROM school_extract
    UNION ALL SELECT 'school_extract', 'regionnumber', regionnumber FROM school_extract
    UNION ALL SELECT 'school_extract', 'region', region FROM school_extract
    UNION ALL SELECT 'school_extract', 'postalcode', postalcode FROM school_extract
    UNION ALL SELECT 'person_extract', 'givenname', givenname FROM person_extract
    UNION ALL SELECT 'person_extract', 'familyname', familyname FROM person_extract
    UNION ALL SELECT 'employee_extract', 'jobtitle', jobtitle FROM employee_extract
    UNION ALL SELECT 'school_statistic', 'ftecapacity', ftecapacity::VARCHAR FROM school_statistic
    UNION ALL SELECT 'child_event', 'childid', childid::VARCHAR FROM child_event
    UNION ALL SELECT 'child_event', 'type', type FROM child_event
    UNION ALL SELECT 'child_transition', 'childid', childid::VARCHAR FROM child_transition
    UNION ALL SELECT 'child_transition', 'actualtransitiondate', actualtransitiondate::VARCHAR FROM child_transition
    UNION ALL SELECT 'employee_event', 'type', type FROM employee_event
    UNION ALL SELECT 'incident', 'accountnumber', accountnumber FROM incident
    UNION ALL SELECT 'review', 'school_number', school_number FROM review
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS checked,
    count(cells.table_name) FILTER (is_required AND cell IS NULL) AS null_violations,
    count(*) FILTER (length(cell) > max_length) AS too_long,
    count(cell) FILTER (
        (is_number AND spelling IS NULL)
        OR (column_name = 'ftecapacity' AND abs(try_cast(cell AS DECIMAL(10, 4))) >= 9999.995)
    ) AS not_convertible
FROM limits
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN parsed_numbers ON spelling = cell
GROUP BY table_name, column_name
