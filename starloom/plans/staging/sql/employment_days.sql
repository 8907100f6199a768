-- uses: employment_status_intervals, calendar
SELECT DISTINCT employeeid, status, day, date_sk, is_business_day
FROM employment_status_intervals
JOIN (SELECT * FROM calendar WHERE year(day) >= 2018) ON day::TIMESTAMP BETWEEN start_time AND end_time
