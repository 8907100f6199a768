-- uses: parsed_numbers
SELECT DISTINCT
    review_id,
    form_id,
    parsed_numbers.school_number,
    time_stamp,
    time_stamp::DATE AS visit_date,
    coalesce(lower(rtrim(results, ' ')) = 'passed', false) AS pass_ind,
    finalscore
FROM review
JOIN parsed_numbers ON spelling = review.school_number
WHERE submitted AND form_id IS NOT NULL AND finalscore IS NOT NULL
    AND time_stamp::DATE BETWEEN DATE '2016-01-01' AND DATE '2020-02-06'
