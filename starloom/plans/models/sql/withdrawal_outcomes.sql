-- uses: logged_events
-- The children that the withdrawal model scores, with what became of them.
SELECT childid, start_date, bool_or(status = 'deactivation' AND day - start_date BETWEEN 1 AND 180) AS withdrew
FROM (SELECT childid, min(day) AS start_date FROM logged_events WHERE status = 'enrollment' GROUP BY childid)
JOIN logged_events USING (childid)
WHERE start_date BETWEEN DATE '2018-01-01' AND DATE '2019-06-30'
GROUP BY childid, start_date
