-- uses: logged_events
WITH starts AS (SELECT childid, min(day) AS start_day FROM logged_events WHERE status = 'enrollment' GROUP BY childid),
exits AS (
    SELECT childid, day AS exit_day, status
    FROM logged_events
    JOIN starts USING (childid)
    WHERE status IN ('graduation', 'deactivation') AND day >= start_day
    QUALIFY row_number() OVER (PARTITION BY childid ORDER BY day, status DESC) = 1
)
SELECT
    date_trunc('month', start_day)::DATE AS cohort_month,
    horizon_days,
    count(*) AS observed,
    count(*) FILTER (status = 'graduation' AND exit_day <= start_day + horizon_days) AS graduated,
    count(*) FILTER (status = 'deactivation' AND exit_day <= start_day + horizon_days) AS withdrawn,
    observed - graduated - withdrawn AS retained,
    retained / observed AS retention
FROM (SELECT *, unnest([30, 90, 180, 365, 730]) AS horizon_days FROM starts)
LEFT JOIN exits USING (childid)
WHERE year(start_day) BETWEEN 2014 AND 2019 AND start_day + horizon_days <= DATE '2020-02-06'
GROUP BY cohort_month, horizon_days
