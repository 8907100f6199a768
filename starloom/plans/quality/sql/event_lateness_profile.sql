SELECT
    date_trunc('month', recordedon)::DATE AS recorded_month,
    count(*) AS events,
    count(*) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay = 0) AS same_day,
    count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
    count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month,
    count(*) FILTER (delay > 30) AS later,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100]::INTEGER AS p95_delay
FROM (SELECT DISTINCT id, recordedon, recordedon::DATE - dateofoccurrence::DATE AS delay FROM child_event)
GROUP BY recorded_month
