-- uses: reported_incidents
WITH gaps AS (
    SELECT
        *,
        createdon > lag(createdon) OVER (PARTITION BY school_number, subjectid ORDER BY createdon) + INTERVAL 72 HOUR
            AS follows_gap
    FROM reported_incidents
    WHERE subjectid IS NOT NULL
),
bursts AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY school_number, subjectid ORDER BY createdon) AS burst
    FROM gaps
)
SELECT school_number, subjectid, min(createdon) AS first_time, max(createdon) AS last_time, count(*) AS incidents
FROM bursts
GROUP BY school_number, subjectid, burst
HAVING count(*) >= 3
