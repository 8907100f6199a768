-- uses: enrollment_days, present_children, present_schools, load_dim_child, load_dim_school, load_dim_enrollment_status
SELECT DISTINCT
    school.school_sk,
    child_sk,
    program::BIGINT AS program_sk,
    date_sk AS enrollment_status_date_sk,
    enrollment_status_sk
FROM enrollment_days
JOIN load_dim_enrollment_status ON lower(rtrim(enrollment_status_desc, ' ')) = status
JOIN load_dim_child ON fms_child_id = childid
JOIN present_children USING (childid)
JOIN present_schools USING (school_id)
JOIN load_dim_school AS school USING (school_number)
