-- uses: enrollment_days, employment_days, present_children, present_employees
SELECT
    school_id,
    day AS work_date,
    count(DISTINCT childid) AS children,
    count(DISTINCT employeeid) AS staff,
    children / nullif(staff, 0) AS children_per_staff
FROM (
    SELECT * FROM enrollment_days JOIN present_children USING (childid) WHERE status = 'enrollment'
    UNION ALL BY NAME
    SELECT * FROM employment_days JOIN present_employees USING (employeeid) WHERE status IN ('hire', 'active')
)
WHERE school_id IS NOT NULL AND is_business_day AND year(day) = 2019
GROUP BY school_id, day
