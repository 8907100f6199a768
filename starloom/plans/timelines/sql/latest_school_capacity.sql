SELECT
    schoolid,
    calculationdate,
    ftecapacity,
    try_cast(round(coalesce(ftecapacity, 0), 2) AS DECIMAL(6, 2)) AS capacity,
    count(*) OVER (PARTITION BY schoolid) AS readings
FROM school_statistic
WHERE schoolid IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY schoolid ORDER BY calculationdate DESC NULLS LAST, ftecapacity DESC NULLS LAST) = 1
