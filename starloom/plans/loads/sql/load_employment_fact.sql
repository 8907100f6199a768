-- uses: employment_days, load_dim_franchise_employee, load_dim_employment_status
SELECT DISTINCT franchise_employee_sk, employment_status_sk, date_sk AS employment_status_date_sk
FROM employment_days
JOIN load_dim_employment_status ON lower(rtrim(employment_status_desc, ' ')) = status
JOIN load_dim_franchise_employee ON fms_employee_id = employeeid
