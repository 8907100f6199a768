SELECT row_number() OVER (ORDER BY form_id) - 1 AS site_visit_type_sk, form_name AS site_visit_type_name
FROM review_form
WHERE form_name IS NULL OR (length(form_name) <= 50 AND lower(rtrim(form_name, ' ')) <> 'default site visit type')
UNION ALL
SELECT -1, 'DEFAULT SITE VISIT TYPE'
