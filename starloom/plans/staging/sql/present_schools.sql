-- uses: parsed_numbers
SELECT DISTINCT id AS school_id, number, school_number, lower(rtrim(regionnumber, ' ')) AS market, istestschool
FROM school_extract
LEFT JOIN parsed_numbers ON spelling = number
WHERE extract_date = (SELECT max(extract_date) FROM school_extract)
