-- uses: enrollment_days, present_children
WITH days AS (SELECT DISTINCT childid, day FROM enrollment_days WHERE status = 'enrollment'),
listings AS (SELECT DISTINCT id AS childid, extract_date, schoolid FROM child_extract),
in_force AS (
    SELECT childid, day, coalesce(max(extract_date) FILTER (extract_date <= day), min(extract_date)) AS extract_date
    FROM days
    JOIN listings USING (childid)
    GROUP BY childid, day
),
credits(school_id, day, is_present) AS (
    SELECT schoolid, day, false FROM in_force JOIN listings USING (childid, extract_date)
    UNION ALL
    SELECT school_id, day, true FROM days JOIN present_children USING (childid)
)
SELECT
    school_id,
    date_trunc('month', day)::DATE AS month,
    count(*) FILTER (NOT is_present) AS child_days_then,
    count(*) FILTER (is_present) AS child_days_now,
    child_days_now - child_days_then AS drift
FROM credits
WHERE school_id IS NOT NULL
GROUP BY school_id, month
