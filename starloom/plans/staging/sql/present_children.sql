SELECT DISTINCT id AS childid, schoolid AS school_id, isdropinonly
FROM child_extract
WHERE extract_date = (SELECT max(extract_date) FROM child_extract)
