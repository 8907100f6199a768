-- uses: quality_visits
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY school_number ORDER BY time_stamp, review_id) AS place FROM quality_visits
)
SELECT
    this.review_id,
    this.school_number,
    this.visit_date,
    (this.place - coalesce(max(other.place) FILTER (other.pass_ind AND other.place < this.place), 0))::INTEGER
        AS failures_in_row,
    (min(other.visit_date) FILTER (other.place > this.place) - this.visit_date)::INTEGER AS days_to_next_visit,
    (min(other.visit_date) FILTER (other.pass_ind AND other.place > this.place) - this.visit_date)::INTEGER
        AS days_to_pass
FROM visits AS this
JOIN visits AS other USING (school_number)
WHERE NOT this.pass_ind
GROUP BY this.review_id, this.school_number, this.visit_date, this.place
