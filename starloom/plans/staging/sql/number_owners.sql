-- uses: present_schools
SELECT school_number, school_id, market
FROM present_schools
WHERE NOT istestschool AND school_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_number ORDER BY school_id) = 1
