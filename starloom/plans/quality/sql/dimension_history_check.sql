-- uses: load_dim_person, person_listings
WITH histories AS (
    SELECT one.fms_person_id, count(DISTINCT one.person_sk) AS versions, count(other.person_sk) AS overlapping_pairs
    FROM load_dim_person AS one
    LEFT JOIN load_dim_person AS other
        ON other.fms_person_id = one.fms_person_id AND other.person_sk > one.person_sk
        AND other.row_effective_date <= one.row_expiration_date AND one.row_effective_date <= other.row_expiration_date
    GROUP BY ALL
)
SELECT
    histories.*,
    id IS NOT NULL AND person_sk IS NULL AS stuck_closed,
    id IS NOT NULL AND person_sk IS NOT NULL AND (
        given IS DISTINCT FROM lower(rtrim(first_name, ' '))
        OR family IS DISTINCT FROM lower(rtrim(last_name, ' '))
        OR born IS DISTINCT FROM date_of_birth::DATE
    ) AS stale
FROM histories
LEFT JOIN (SELECT * FROM load_dim_person WHERE row_expiration_date = DATE '2999-12-31') USING (fms_person_id)
LEFT JOIN (SELECT * FROM person_listings WHERE is_newest) ON id = fms_person_id
WHERE overlapping_pairs > 0 OR stuck_closed OR stale
