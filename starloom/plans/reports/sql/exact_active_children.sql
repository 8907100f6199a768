-- uses: child_markets
-- The true counts that the sketches estimate.
SELECT market, period, count(DISTINCT childid) AS children
FROM (
    SELECT childid, unnest([strftime(dateofoccurrence, '%Y-%m'), strftime(dateofoccurrence, '%Y'), 'all']) AS period
    FROM child_event
    WHERE year(dateofoccurrence) BETWEEN 2014 AND 2019
)
JOIN child_markets USING (childid)
GROUP BY ALL
