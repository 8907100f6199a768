-- uses: logged_events, present_children
-- The moves from which graduation odds are estimated. The target is a program code or the name of an exit.
WITH steps AS (
    SELECT
        *,
        lead(CASE WHEN status = 'enrollment' THEN program::VARCHAR ELSE status END)
            OVER (PARTITION BY childid ORDER BY day, id) AS target
    FROM logged_events
    WHERE day BETWEEN DATE '2014-01-01' AND DATE '2020-02-06'
        AND (status IN ('graduation', 'deactivation') OR (status = 'enrollment' AND program IS NOT NULL))
)
SELECT school_id, program, target, count(*) AS moves
FROM steps
JOIN present_children USING (childid)
WHERE status = 'enrollment' AND target IS NOT NULL AND school_id IS NOT NULL
GROUP BY ALL
