-- uses: member_versions
SELECT
    member_sk AS child_sk,
    person_sk,
    school_sk,
    id AS fms_child_id,
    isdropinonly AS drop_in_ind,
    row_effective_date,
    row_expiration_date
FROM member_versions
WHERE role = 'child'
