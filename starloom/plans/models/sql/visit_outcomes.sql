-- uses: quality_visits
-- The visits that the failure model scores, with how they ended.
SELECT review_id, school_number, NOT pass_ind AS failed FROM quality_visits WHERE visit_date >= DATE '2019-01-01'
