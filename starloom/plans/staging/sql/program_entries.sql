SELECT childid, nextprimaryprogram AS program, min(actualtransitiondate)::DATE AS day
FROM child_transition
WHERE childid IS NOT NULL AND actualtransitiondate IS NOT NULL AND nextprimaryprogram IS NOT NULL
GROUP BY ALL
