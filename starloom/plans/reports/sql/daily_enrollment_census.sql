-- uses: enrollment_days, present_children
SELECT
    school_id,
    status,
    day AS census_date,
    count(DISTINCT childid) AS children,
    count(DISTINCT childid) FILTER (isdropinonly) AS drop_in_children
FROM enrollment_days
JOIN present_children USING (childid)
WHERE school_id IS NOT NULL
GROUP BY ALL
