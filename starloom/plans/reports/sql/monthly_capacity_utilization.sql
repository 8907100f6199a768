-- uses: daily_enrollment_census, daily_readings
SELECT
    school_id,
    month,
    child_days,
    ftecapacity AS capacity,
    CASE WHEN ftecapacity > 0 THEN child_days / (ftecapacity * dayofmonth(last_day(month)))::DOUBLE END AS utilization
FROM (
    SELECT school_id, date_trunc('month', census_date)::DATE AS month, sum(children)::BIGINT AS child_days
    FROM daily_enrollment_census
    WHERE status = 'enrollment'
    GROUP BY ALL
)
LEFT JOIN daily_readings ON schoolid = school_id AND day = last_day(month)
