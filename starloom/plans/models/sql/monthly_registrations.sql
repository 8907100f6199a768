-- uses: logged_events, child_markets
-- The months that are forecast, with what happened in them and a year before.
WITH registrations AS (
    SELECT market, date_trunc('month', min(day))::DATE AS registered_in
    FROM logged_events
    JOIN child_markets USING (childid)
    WHERE status = 'registration'
    GROUP BY childid, market
),
months AS (
    SELECT DISTINCT market, make_date(2019, unnest(range(1, 13)), 1) AS month
    FROM registrations
    WHERE year(registered_in) BETWEEN 2014 AND 2018
)
SELECT
    market,
    month,
    count(*) FILTER (registered_in = month) AS actual,
    count(*) FILTER (registered_in + INTERVAL 1 YEAR = month) AS last_year
FROM months
JOIN registrations USING (market)
GROUP BY market, month
