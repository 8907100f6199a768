-- uses: person_listings
WITH runs AS (SELECT DISTINCT run, extract_date FROM person_listings),
compared AS (
    SELECT
        coalesce(this.id, earlier.id) AS id,
        coalesce(this.run, earlier.run + 1) AS run,
        this.given IS DISTINCT FROM earlier.given AS given_differs,
        this.family IS DISTINCT FROM earlier.family AS family_differs,
        this.born IS DISTINCT FROM earlier.born AS born_differs,
        CASE
            WHEN this.id IS NULL THEN 'missing'
            WHEN this.run = min(this.run) OVER (PARTITION BY this.id) THEN 'new'
            WHEN earlier.id IS NULL THEN 'returned'
            WHEN this.given <> earlier.given OR this.family <> earlier.family OR this.born <> earlier.born
                THEN 'changed'
            WHEN given_differs OR family_differs OR born_differs THEN 'null_change'
        END AS action
    FROM person_listings AS this
    FULL JOIN person_listings AS earlier ON earlier.id = this.id AND earlier.run + 1 = this.run
)
SELECT
    id,
    extract_date,
    action,
    CASE WHEN action IN ('changed', 'null_change') THEN given_differs END AS givenname_changed,
    CASE WHEN action IN ('changed', 'null_change') THEN family_differs END AS familyname_changed,
    CASE WHEN action IN ('changed', 'null_change') THEN born_differs END AS birthdate_changed
FROM compared
JOIN runs USING (run)
WHERE action IS NOT NULL
