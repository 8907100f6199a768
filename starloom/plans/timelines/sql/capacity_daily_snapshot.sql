-- uses: daily_readings
SELECT
    schoolid,
    day AS capacity_date,
    coalesce(ftecapacity, 0)::DECIMAL(10, 4) AS capacity,
    (day - calculationdate::DATE)::INTEGER AS age_days
FROM daily_readings
