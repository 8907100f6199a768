-- uses: load_dim_school, load_dim_child, load_dim_franchise_employee, load_dim_enrollment_status
-- uses: load_dim_employment_status
-- uses: load_enrollment_fact, load_employment_fact, load_incident_fact, load_site_visit_fact
WITH children AS (
    SELECT fact.school_sk, count(DISTINCT (fms_child_id, enrollment_status_date_sk)) AS days
    FROM load_enrollment_fact AS fact
    JOIN load_dim_child USING (child_sk)
    JOIN load_dim_enrollment_status USING (enrollment_status_sk)
    WHERE lower(rtrim(enrollment_status_desc, ' ')) = 'enrollment'
    GROUP BY ALL
),
staff AS (
    SELECT school_sk, count(DISTINCT (fms_employee_id, employment_status_date_sk)) AS days
    FROM load_employment_fact
    JOIN load_dim_franchise_employee USING (franchise_employee_sk)
    JOIN load_dim_employment_status USING (employment_status_sk)
    WHERE lower(rtrim(employment_status_desc, ' ')) IN ('hire', 'active')
        AND employment_status_date_sk // 10000 = 2019 AND row_expiration_date = DATE '2999-12-31'
    GROUP BY ALL
),
mishaps AS (SELECT school_sk, count(*) AS total FROM load_incident_fact WHERE year(incident_date) = 2019 GROUP BY ALL),
inspections AS (
    SELECT school_sk, count(*) AS total, avg(pass_ind::INTEGER) AS pass_rate
    FROM load_site_visit_fact
    WHERE site_visit_date_sk // 10000 = 2019
    GROUP BY ALL
)
SELECT
    school_sk,
    school_number,
    school_market_sk,
    coalesce(children.days, 0) AS child_days,
    coalesce(staff.days, 0) AS staff_days,
    coalesce(mishaps.total, 0) AS incidents,
    coalesce(inspections.total, 0) AS visits,
    pass_rate,
    rank() OVER (PARTITION BY school_market_sk ORDER BY coalesce(children.days, 0) DESC)::INTEGER AS market_rank
FROM load_dim_school
LEFT JOIN children USING (school_sk)
LEFT JOIN staff USING (school_sk)
LEFT JOIN mishaps USING (school_sk)
LEFT JOIN inspections USING (school_sk)
WHERE row_expiration_date = DATE '2999-12-31'
