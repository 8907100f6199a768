-- uses: logged_events, load_dim_child
WITH firsts AS (
    SELECT childid, status, min(day) AS day, min(day) FILTER (recordedon < TIMESTAMP '2019-12-01') AS early_day,
        strftime(min(day), '%Y%m%d')::BIGINT AS date_sk
    FROM logged_events
    WHERE day BETWEEN DATE '2014-01-01' AND DATE '2020-02-06'
        AND status IN ('inquiry', 'tour', 'registration', 'enrollment', 'deactivation', 'graduation')
    GROUP BY childid, status
),
newest AS (
    SELECT fms_child_id AS childid, child_sk, school_sk
    FROM load_dim_child
    QUALIFY child_sk = max(child_sk) OVER (PARTITION BY fms_child_id)
)
SELECT
    childid,
    coalesce(min(child_sk), -1) AS child_sk,
    coalesce(min(school_sk), -1) AS school_sk,
    coalesce(min(date_sk) FILTER (status = 'inquiry'), -1) AS inquiry_date_sk,
    coalesce(min(date_sk) FILTER (status = 'tour'), -1) AS tour_date_sk,
    coalesce(min(date_sk) FILTER (status = 'registration'), -1) AS registration_date_sk,
    coalesce(min(date_sk) FILTER (status = 'enrollment'), -1) AS enrollment_date_sk,
    coalesce(min(date_sk) FILTER (status = 'deactivation'), -1) AS deactivation_date_sk,
    coalesce(min(date_sk) FILTER (status = 'graduation'), -1) AS graduation_date_sk,
    (min(day) FILTER (status = 'enrollment') - min(day) FILTER (status = 'inquiry'))::INTEGER AS days_to_enroll,
    CASE
        WHEN count(early_day) = 0 THEN 'insert'
        WHEN bool_or(day IS DISTINCT FROM early_day) THEN 'update'
        ELSE 'none'
    END AS change
FROM firsts
LEFT JOIN newest USING (childid)
GROUP BY childid
