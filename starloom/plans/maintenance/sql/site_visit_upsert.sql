-- uses: finished_reviews
SELECT school_number, form_id, visit_date, review_id, finalscore AS score_value, pass_ind
FROM finished_reviews
QUALIFY row_number() OVER (PARTITION BY school_number, form_id, visit_date ORDER BY time_stamp DESC, review_id DESC) = 1
