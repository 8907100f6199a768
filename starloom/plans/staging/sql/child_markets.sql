-- uses: present_children, present_schools
SELECT childid, market
FROM present_children
JOIN present_schools USING (school_id)
WHERE NOT istestschool AND market IS NOT NULL
