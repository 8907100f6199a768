SELECT DISTINCT
    id,
    childid,
    lower(rtrim(type, ' ')) AS status,
    dateofoccurrence,
    dateofoccurrence::DATE AS day,
    newprimaryprogram AS program,
    recordedon
FROM child_event
WHERE childid IS NOT NULL AND type IS NOT NULL AND dateofoccurrence IS NOT NULL
