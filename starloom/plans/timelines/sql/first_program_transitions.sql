SELECT
    childid,
    program,
    actualtransitiondate AS transition_time,
    version,
    count(*) OVER (PARTITION BY childid, program) - 1 AS later_rows
FROM (SELECT *, coalesce(nextprimaryprogram, -1) AS program FROM child_transition)
WHERE childid IS NOT NULL AND actualtransitiondate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY childid, program ORDER BY actualtransitiondate, version NULLS FIRST) = 1
