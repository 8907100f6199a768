-- uses: present_children, present_schools, load_dim_child, load_dim_school
SELECT
    child_versions,
    school_versions,
    count(*) AS children,
    child_versions * school_versions AS factor,
    count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT
        (SELECT count(*) FROM load_dim_child WHERE fms_child_id = childid) AS child_versions,
        (SELECT count(*) FROM load_dim_school WHERE school_number = present_schools.school_number) AS school_versions
    FROM present_children
    LEFT JOIN present_schools USING (school_id)
)
GROUP BY child_versions, school_versions
