-- uses: calendar
WITH days AS (
    SELECT
        day,
        year(day)::INTEGER AS year,
        count(*) FILTER (dayofweek(day) = 0 OR dayofyear(day) = 1) OVER (PARTITION BY year(day) ORDER BY day) AS week
    FROM calendar
),
events AS (
    SELECT DISTINCT id, childid, dateofoccurrence::DATE AS day, lower(rtrim(type, ' ')) AS status
    FROM child_event
),
weeks AS (
    SELECT year, week::INTEGER AS week_of_year, status, count(id) AS events, count(DISTINCT childid) AS children
    FROM (SELECT *, unnest(['registration', 'enrollment', 'deactivation', 'graduation']) AS status FROM days)
    LEFT JOIN events USING (day, status)
    GROUP BY ALL
)
SELECT
    this.*,
    sum(this.events) OVER (PARTITION BY this.year, this.status ORDER BY this.week_of_year)::BIGINT AS events_to_date,
    earlier.events AS prior_year_events
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.year = this.year - 1 AND earlier.week_of_year = this.week_of_year AND earlier.status = this.status
