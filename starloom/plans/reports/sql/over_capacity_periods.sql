-- uses: daily_enrollment_census, daily_readings
WITH crowded AS (
    SELECT
        school_id,
        day,
        children - drop_in_children AS place_holders,
        ftecapacity,
        day - row_number() OVER (PARTITION BY school_id ORDER BY day)::INTEGER AS island
    FROM daily_enrollment_census
    JOIN daily_readings ON schoolid = school_id AND day = census_date
    WHERE status = 'enrollment' AND ftecapacity > 0 AND children - drop_in_children > ftecapacity
)
SELECT
    school_id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS days,
    max(place_holders) AS peak_children,
    max(place_holders / ftecapacity::DOUBLE) AS peak_utilization
FROM crowded
GROUP BY school_id, island
