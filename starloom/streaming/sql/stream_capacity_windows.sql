SELECT
    schoolid,
    calculationdate::DATE - (dayofweek(calculationdate) + 7 * weeks_back)::INTEGER AS window_start,
    count(*) AS readings,
    count(*) - count(ftecapacity) AS missing_values,
    min(ftecapacity) AS min_capacity,
    max(ftecapacity) AS max_capacity,
    avg(ftecapacity) AS mean_capacity
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM school_statistic)
WHERE schoolid IS NOT NULL AND calculationdate IS NOT NULL
GROUP BY schoolid, window_start
