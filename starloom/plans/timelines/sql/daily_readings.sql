-- uses: calendar
-- The reading in force for each school on each day of 2019.
WITH readings AS (
    SELECT schoolid, calculationdate, max(ftecapacity) AS ftecapacity
    FROM school_statistic
    WHERE schoolid IS NOT NULL AND calculationdate IS NOT NULL
    GROUP BY ALL
),
school_days AS (
    SELECT schoolid, day, (day + 1)::TIMESTAMP AS next_midnight
    FROM (SELECT schoolid, min(calculationdate)::DATE AS first_day FROM readings GROUP BY schoolid)
    JOIN calendar ON day >= first_day
    WHERE year(day) = 2019
)
SELECT school_days.schoolid, day, calculationdate, ftecapacity
FROM school_days
ASOF JOIN readings ON readings.schoolid = school_days.schoolid AND next_midnight > calculationdate
