-- uses: school_versions
SELECT
    * EXCLUDE (open_from, open_until, is_first, last_absent),
    CASE WHEN is_first THEN DATE '1900-01-01' ELSE open_from END::TIMESTAMP AS row_effective_date,
    coalesce(last_absent - 1, open_until)::TIMESTAMP AS row_expiration_date
FROM school_versions
