SELECT employeeid, dateofoccurrence AS start_time, lower(rtrim(type, ' ')) AS status
FROM employee_event
WHERE employeeid IS NOT NULL AND type IS NOT NULL AND dateofoccurrence IS NOT NULL
