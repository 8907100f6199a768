-- The live status dimension apart from its keys, which depend on the order of arrival.
SELECT lower(rtrim(type, ' ')) AS status, min(recordedon) AS first_recorded, max(recordedon) AS last_recorded
FROM child_event
WHERE length(type) <= 50
GROUP BY ALL
