-- uses: logged_events, child_markets
WITH registrations AS (
    SELECT childid, min(day) AS registered_on FROM logged_events WHERE status = 'registration' GROUP BY childid
),
waits AS (
    SELECT childid, min(day - registered_on) AS wait
    FROM logged_events
    JOIN registrations USING (childid)
    WHERE status = 'enrollment' AND day - registered_on BETWEEN 0 AND 90
    GROUP BY childid
)
SELECT
    market,
    year(registered_on)::INTEGER AS registration_year,
    count(*) AS registered,
    count(wait) AS converted,
    converted / registered AS conversion_rate,
    median(wait) AS median_wait
FROM registrations
JOIN child_markets USING (childid)
LEFT JOIN waits USING (childid)
WHERE year(registered_on) BETWEEN 2014 AND 2019
GROUP BY market, registration_year
