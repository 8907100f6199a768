-- uses: logged_events
SELECT childid, day, true AS is_logged, id, status, coalesce(program, -1) AS program, recordedon
FROM logged_events
WHERE dateofoccurrence BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2019-12-31'
UNION ALL
SELECT childid, min(actualtransitiondate)::DATE, false, -1, 'enrollment', coalesce(nextprimaryprogram, -1), NULL
FROM child_transition
WHERE childid IS NOT NULL AND actualtransitiondate IS NOT NULL
GROUP BY childid, coalesce(nextprimaryprogram, -1)
