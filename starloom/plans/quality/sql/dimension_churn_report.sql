-- uses: load_dim_person, load_dim_school, load_dim_child, load_dim_franchise_employee
WITH versions(table_name, id, effective, tracked) AS (
    SELECT 'dim_person', fms_person_id, row_effective_date,
        MAP {'first_name': first_name, 'last_name': last_name, 'date_of_birth': date_of_birth::VARCHAR}
    FROM load_dim_person
    UNION ALL
    SELECT 'dim_school', fms_school_id, row_effective_date::DATE,
        MAP {
            'school_number': school_number::VARCHAR, 'school_name': school_name,
            'school_market_sk': school_market_sk::VARCHAR, 'opening_date': opening_date::VARCHAR,
            'capacity': capacity::VARCHAR, 'state_code': state_code, 'zip_code': zip_code
        }
    FROM load_dim_school
    UNION ALL
    SELECT 'dim_child', fms_child_id, row_effective_date,
        MAP {'person_sk': person_sk::VARCHAR, 'school_sk': school_sk::VARCHAR, 'drop_in_ind': drop_in_ind::VARCHAR}
    FROM load_dim_child
    UNION ALL
    SELECT 'dim_franchise_employee', fms_employee_id, row_effective_date,
        MAP {'person_sk': person_sk::VARCHAR, 'school_sk': school_sk::VARCHAR, 'job_title': job_title}
    FROM load_dim_franchise_employee
),
cells AS (
    SELECT table_name, id, effective, entry.key AS column_name, lower(rtrim(entry.value, ' ')) AS cell
    FROM (SELECT *, unnest(map_entries(tracked)) AS entry FROM versions)
)
SELECT table_name, effective AS extract_date, column_name, count(*) AS versions
FROM (
    SELECT *
    FROM cells
    QUALIFY cell <> lag(cell) OVER (PARTITION BY table_name, id, column_name ORDER BY effective)
)
WHERE effective > DATE '1900-01-01'
GROUP BY ALL
