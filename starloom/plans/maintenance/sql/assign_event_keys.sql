SELECT id, row_number() OVER (ORDER BY load_number, childid NULLS FIRST, id) - 1 AS event_sk, load_number
FROM (SELECT DISTINCT id, childid, (recordedon >= TIMESTAMP '2019-01-01')::INTEGER AS load_number FROM child_event)
