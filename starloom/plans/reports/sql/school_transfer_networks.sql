WITH RECURSIVE stays AS (
    SELECT schoolid, lag(schoolid) OVER (PARTITION BY role, id ORDER BY extract_date) AS came_from
    FROM (
        SELECT 'child' AS role, id, extract_date, schoolid FROM child_extract
        UNION SELECT 'employee', id, extract_date, schoolid FROM employee_extract
    )
    WHERE schoolid IS NOT NULL
),
moves AS (SELECT came_from AS origin, schoolid AS target FROM stays WHERE came_from <> schoolid),
links AS (SELECT origin, target FROM moves UNION SELECT target, origin FROM moves),
reach(schoolid, reached) AS (
    SELECT DISTINCT schoolid, schoolid FROM stays
    UNION
    SELECT schoolid, target FROM reach JOIN links ON origin = reached
)
SELECT
    schoolid,
    min(reached) AS network_id,
    count(*) AS network_size,
    (SELECT count(*) FROM moves WHERE target = schoolid) AS moves_in,
    (SELECT count(*) FROM moves WHERE origin = schoolid) AS moves_out
FROM reach
GROUP BY schoolid
