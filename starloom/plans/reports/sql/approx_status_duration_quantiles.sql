-- uses: logged_events
WITH durations AS (
    SELECT status, year(day)::INTEGER AS year, lead(day) OVER (PARTITION BY childid ORDER BY day, id) - day AS days
    FROM logged_events
    WHERE day BETWEEN DATE '2014-01-01' AND DATE '2020-02-06'
)
SELECT
    status,
    year,
    len(sorted) AS intervals,
    sorted[(len(sorted) * 50 + 99) // 100] AS p50_days,
    sorted[(len(sorted) * 90 + 99) // 100] AS p90_days,
    sorted[(len(sorted) * 99 + 99) // 100] AS p99_days
FROM (
    SELECT status, year, list(days::INTEGER ORDER BY days) AS sorted
    FROM durations
    WHERE days IS NOT NULL
    GROUP BY ALL
)
