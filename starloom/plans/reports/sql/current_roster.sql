-- uses: member_versions, load_dim_person, load_dim_school
SELECT
    role,
    member_sk,
    id AS person_id,
    first_name,
    last_name,
    school_number,
    school_name,
    jobtitle AS job_title,
    isdropinonly AS drop_in_ind
FROM (SELECT * FROM member_versions WHERE row_expiration_date = DATE '2999-12-31')
LEFT JOIN (SELECT * FROM load_dim_person WHERE row_expiration_date = DATE '2999-12-31') USING (person_sk)
LEFT JOIN (SELECT * FROM load_dim_school WHERE row_expiration_date = DATE '2999-12-31') USING (school_sk)
