-- uses: person_versions_by_run
SELECT * EXCLUDE (runs_ago) FROM person_versions_by_run WHERE runs_ago = 0
