SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY snapshot_at, line_no) - 1 AS agency_id,
    original_agency_id, agency_name, snapshot_at AS first_seen
FROM (
    SELECT *, coalesce(agency_id, 'default') AS original_agency_id
    FROM gtfs_agency
    QUALIFY row_number() OVER (
        PARTITION BY slug, original_agency_id, agency_name ORDER BY snapshot_at, line_no
    ) = 1
)
