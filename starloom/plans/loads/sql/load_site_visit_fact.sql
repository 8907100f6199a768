-- uses: quality_visits, load_dim_school, load_dim_site_visit_type
SELECT
    school_sk,
    site_visit_type_sk,
    strftime(visit_date, '%Y%m%d')::BIGINT AS site_visit_date_sk,
    pass_ind,
    finalscore AS score_value
FROM quality_visits
JOIN load_dim_school USING (school_number)
JOIN review_form USING (form_id)
JOIN load_dim_site_visit_type ON lower(rtrim(site_visit_type_name, ' ')) = lower(rtrim(form_name, ' '))
QUALIFY count(*) OVER (PARTITION BY school_sk, site_visit_type_sk, visit_date) = 1
