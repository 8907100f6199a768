-- uses: enrollment_status_intervals, calendar
SELECT DISTINCT childid, status, program, day, date_sk, is_business_day
FROM enrollment_status_intervals
JOIN (SELECT * FROM calendar WHERE year(day) = 2019) ON day BETWEEN start_date AND end_date
