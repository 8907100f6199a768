-- uses: quality_visits, number_owners
WITH quarters AS (
    SELECT
        market,
        date_trunc('quarter', visit_date)::DATE AS quarter_start,
        count(*) AS visits,
        count(*) FILTER (pass_ind) AS passed,
        count(DISTINCT school_number) AS schools,
        passed / visits AS pass_rate,
        avg(finalscore) AS mean_score
    FROM quality_visits
    JOIN number_owners USING (school_number)
    WHERE market IS NOT NULL
    GROUP BY market, quarter_start
)
SELECT this.*, earlier.pass_rate AS previous_pass_rate
FROM quarters AS this
LEFT JOIN quarters AS earlier
    ON earlier.market = this.market AND earlier.quarter_start + INTERVAL 3 MONTH = this.quarter_start
