-- Every day that a daily table or a weekly report can hold.
SELECT
    stamp::DATE AS day,
    strftime(stamp, '%Y%m%d')::BIGINT AS date_sk,
    isodow(stamp) <= 5 AND strftime(stamp, '%m-%d') NOT IN ('01-01', '07-04', '12-25') AS is_business_day
FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) AS series(stamp)
