-- uses: daily_enrollment_census, present_schools, cases
SELECT school_id, child_days, count(incidentid) AS incidents, count(incidentid) * 1000 / child_days AS rate
FROM (
    SELECT school_id, sum(children)::BIGINT AS child_days
    FROM daily_enrollment_census
    WHERE status = 'enrollment'
    GROUP BY ALL
)
LEFT JOIN present_schools USING (school_id)
LEFT JOIN (SELECT * FROM cases WHERE year(day) = 2019) USING (school_number)
GROUP BY school_id, child_days
