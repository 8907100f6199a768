-- uses: present_children
WITH listings AS (SELECT DISTINCT id AS childid, extract_date, schoolid FROM child_extract),
matched AS (
    SELECT
        id,
        childid,
        coalesce(
            max(extract_date) FILTER (extract_date <= dateofoccurrence::DATE),
            min(extract_date) FILTER (dateofoccurrence IS NOT NULL)
        ) AS extract_date
    FROM child_event
    LEFT JOIN listings USING (childid)
    GROUP BY id, childid
)
SELECT
    id,
    childid,
    extract_date AS matched_extract_date,
    schoolid AS schoolid_then,
    school_id AS schoolid_now,
    coalesce(schoolid <> school_id, false) AS moved
FROM matched
LEFT JOIN listings USING (childid, extract_date)
LEFT JOIN present_children USING (childid)
