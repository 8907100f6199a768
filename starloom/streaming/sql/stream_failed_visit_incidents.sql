-- uses: quality_visits, cases
SELECT review_id, incidentid, school_number, time_stamp AS visit_time, createdon AS incident_time
FROM quality_visits
JOIN cases USING (school_number)
WHERE NOT pass_ind AND createdon > time_stamp AND createdon <= time_stamp + INTERVAL 14 DAY
