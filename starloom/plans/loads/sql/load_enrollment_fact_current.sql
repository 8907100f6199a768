-- uses: load_enrollment_fact
SELECT *
FROM load_enrollment_fact
WHERE child_sk IN (SELECT child_sk FROM load_dim_child WHERE row_expiration_date = DATE '2999-12-31')
    AND school_sk IN (SELECT school_sk FROM load_dim_school WHERE row_expiration_date = DATE '2999-12-31')
