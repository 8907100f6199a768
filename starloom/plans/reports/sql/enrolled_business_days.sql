-- uses: enrollment_days
SELECT
    childid,
    program,
    date_trunc('month', day)::DATE AS month,
    count(*)::INTEGER AS calendar_days,
    count(*) FILTER (is_business_day)::INTEGER AS business_days
FROM enrollment_days
WHERE status = 'enrollment'
GROUP BY ALL
