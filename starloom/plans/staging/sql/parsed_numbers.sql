-- Every spelling of a school number that parses, with its value.
SELECT spelling, school_number
FROM (
    SELECT
        spelling,
        CASE
            WHEN regexp_full_match(spelling, ' *') THEN 0
            WHEN regexp_full_match(spelling, ' *[+-]?[0-9]+ *') THEN try_cast(trim(spelling, ' ') AS INTEGER)
        END AS school_number
    FROM (
        SELECT number FROM school_extract
        UNION SELECT accountnumber FROM incident
        UNION SELECT school_number FROM review
    ) AS spellings(spelling)
)
WHERE school_number IS NOT NULL
