-- uses: enrollment_status_intervals
WITH covered AS (
    SELECT DISTINCT childid, start_date + unnest(range(days))::INTEGER AS day
    FROM enrollment_status_intervals
    WHERE status = 'enrollment'
),
spells AS (
    SELECT childid, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY childid ORDER BY day)::INTEGER AS island
        FROM covered
        WHERE day <= DATE '2020-02-06'
    )
    GROUP BY childid, island
)
SELECT
    childid,
    (row_number() OVER in_order)::INTEGER AS spell_number,
    start_date,
    end_date,
    days,
    (start_date - lag(end_date) OVER in_order - 1)::INTEGER AS gap_days
FROM spells
WINDOW in_order AS (PARTITION BY childid ORDER BY start_date)
