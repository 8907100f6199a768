-- uses: finished_reviews
SELECT * FROM finished_reviews WHERE form_id = 1
