-- uses: quality_visits
-- The three batches of the strict load, apart from the wording of the message.
WITH totals AS (
    SELECT count(*) FILTER (visits = 1) AS alone, count(*) AS days
    FROM (SELECT count(*) AS visits FROM quality_visits GROUP BY school_number, visit_date)
),
outcomes(batch_sk, status_code, row_insert_count, row_update_count, row_delete_count, rows_after) AS (
    SELECT 0::BIGINT, 'S', alone, 0::BIGINT, 0, alone FROM totals
    UNION ALL SELECT 1, 'F', 0, 0, 0, alone FROM totals WHERE days > alone
    UNION ALL SELECT 1, 'S', alone, 0, alone, alone FROM totals WHERE days = alone
    UNION ALL SELECT 2, 'S', days, 0, alone, days FROM totals
)
SELECT * FROM outcomes
