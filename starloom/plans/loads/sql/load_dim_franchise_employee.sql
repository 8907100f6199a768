-- uses: member_versions
SELECT
    member_sk AS franchise_employee_sk,
    person_sk,
    school_sk,
    id AS fms_employee_id,
    jobtitle AS job_title,
    row_effective_date,
    row_expiration_date
FROM member_versions
WHERE role = 'employee'
