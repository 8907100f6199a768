-- uses: logged_events
SELECT id, childid, status, day AS event_date, coalesce(program, -1) AS program, recordedon FROM logged_events
