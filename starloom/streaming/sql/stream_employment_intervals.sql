-- uses: employment_status_intervals
SELECT employeeid, start_time, status, end_time, emp_rank = max(emp_rank) OVER (PARTITION BY employeeid) AS is_last
FROM employment_status_intervals
QUALIFY emp_rank = max(emp_rank) OVER (PARTITION BY employeeid, start_time, status)
