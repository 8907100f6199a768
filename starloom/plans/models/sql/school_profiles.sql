-- uses: quality_visits, cases
-- The figures by which schools are put into peer groups.
SELECT
    school_number,
    avg(finalscore) AS mean_score,
    avg(pass_ind::INTEGER) AS pass_rate,
    (SELECT count(*) FROM cases WHERE cases.school_number = quality_visits.school_number) AS incidents
FROM quality_visits
GROUP BY school_number
