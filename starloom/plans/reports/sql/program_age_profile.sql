-- uses: program_entries, person_listings
WITH groups AS (
    SELECT
        program,
        year(day)::INTEGER AS entry_year,
        count(*) AS children,
        list((day - born)::INTEGER ORDER BY day - born) FILTER (year(born) > 1900 AND day >= born) AS ages
    FROM program_entries
    LEFT JOIN (SELECT * FROM person_listings WHERE is_newest) ON id = childid
    GROUP BY ALL
)
SELECT
    program,
    entry_year,
    children,
    children - coalesce(len(ages), 0) AS unknown_age,
    ages[(len(ages) * 10 + 99) // 100] AS p10_days,
    ages[(len(ages) * 50 + 99) // 100] AS p50_days,
    ages[(len(ages) * 90 + 99) // 100] AS p90_days
FROM groups
