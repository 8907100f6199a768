-- uses: load_dim_school_market, load_dim_enrollment_status, load_dim_employment_status, load_dim_incident_type
-- uses: load_dim_site_visit_type, load_dim_person, load_dim_school, load_dim_child, load_dim_franchise_employee
-- uses: load_enrollment_fact, load_employment_fact, load_incident_fact, load_site_visit_fact
WITH sizes(table_name, row_count) AS (
    SELECT 'dim_date', DATE '2099-12-31' - DATE '1900-01-01'
    UNION ALL SELECT 'dim_program', 19
    UNION ALL SELECT 'dim_school_market', count(*) - 1 FROM load_dim_school_market
    UNION ALL SELECT 'dim_enrollment_status', count(*) - 1 FROM load_dim_enrollment_status
    UNION ALL SELECT 'dim_employment_status', count(*) - 1 FROM load_dim_employment_status
    UNION ALL SELECT 'dim_incident_type', count(*) - 1 FROM load_dim_incident_type
    UNION ALL SELECT 'dim_site_visit_type', count(*) - 1 FROM load_dim_site_visit_type
    UNION ALL SELECT 'dim_person', count(*) FROM load_dim_person
    UNION ALL SELECT 'dim_school', count(*) FROM load_dim_school
    UNION ALL SELECT 'dim_child', count(*) FROM load_dim_child
    UNION ALL SELECT 'dim_franchise_employee', count(*) FROM load_dim_franchise_employee
    UNION ALL SELECT 'enrollment_fact', count(*) FROM load_enrollment_fact
    UNION ALL SELECT 'franchise_employment_fact', count(*) FROM load_employment_fact
    UNION ALL SELECT 'incident_fact', count(*) FROM load_incident_fact
    UNION ALL SELECT 'site_visit_fact', count(*) FROM load_site_visit_fact
),
extracts(table_name, batches) AS (
    SELECT unnest(['dim_school_market', 'dim_school']), count(DISTINCT extract_date) FROM school_extract
    UNION ALL SELECT 'dim_person', count(DISTINCT extract_date) FROM person_extract
    UNION ALL SELECT 'dim_child', count(DISTINCT extract_date) FROM child_extract
    UNION ALL SELECT 'dim_franchise_employee', count(DISTINCT extract_date) FROM employee_extract
)
SELECT table_name, row_count, coalesce(batches, 1) AS successful_batches, 0::BIGINT AS failed_batches
FROM sizes
LEFT JOIN extracts USING (table_name)
