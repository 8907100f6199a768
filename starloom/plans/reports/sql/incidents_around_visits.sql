-- uses: quality_visits, reported_incidents
SELECT
    review_id,
    school_number,
    visit_date,
    pass_ind,
    count(*) FILTER (visit_date - day BETWEEN 1 AND 30) AS incidents_before,
    count(*) FILTER (day = visit_date) AS incidents_same_day,
    count(*) FILTER (day - visit_date BETWEEN 1 AND 30) AS incidents_after
FROM quality_visits
LEFT JOIN reported_incidents USING (school_number)
GROUP BY ALL
