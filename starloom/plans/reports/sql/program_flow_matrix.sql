-- uses: program_entries
SELECT
    from_program,
    to_program,
    count(*) AS children,
    avg(days) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_program) AS share
FROM (
    SELECT lag(program) OVER in_order AS from_program, program AS to_program, day - lag(day) OVER in_order AS days
    FROM program_entries
    WINDOW in_order AS (PARTITION BY childid ORDER BY day, program)
)
WHERE from_program IS NOT NULL
GROUP BY from_program, to_program
