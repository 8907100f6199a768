-- uses: reported_incidents
WITH weeks AS (
    SELECT school_number, day - dayofweek(day)::INTEGER AS week_start, count(*) AS incidents
    FROM reported_incidents
    GROUP BY ALL
)
SELECT weeks.*, count(incidentid) AS previous_incidents, count(incidentid) / 8 AS baseline
FROM weeks
LEFT JOIN reported_incidents AS earlier
    ON earlier.school_number = weeks.school_number AND day BETWEEN week_start - 56 AND week_start - 1
WHERE incidents >= 4
GROUP BY weeks.school_number, week_start, incidents
HAVING incidents > 3 * baseline
