-- uses: enrollment_event_timeline
SELECT
    this.childid,
    this.row_rank,
    this.status,
    this.program,
    this.event_date AS start_date,
    CASE
        WHEN successor.childid IS NOT NULL THEN successor.event_date
        WHEN this.status IN ('deactivation', 'graduation') THEN this.event_date
        WHEN this.status IN ('registration', 'enrollment') THEN DATE '2020-02-06'
    END AS end_date,
    successor.childid IS NULL AS is_last,
    CASE WHEN end_date >= start_date THEN end_date - start_date + 1 ELSE 0 END::INTEGER AS days
FROM enrollment_event_timeline AS this
LEFT JOIN enrollment_event_timeline AS successor
    ON successor.childid = this.childid AND successor.row_rank = this.row_rank + 1
