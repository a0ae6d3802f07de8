-- uses: unmapped_references service_windows readable_dates
WITH records (slug, snapshot_at, file, times, dates) AS (
    SELECT slug, snapshot_at, 'stop_times', [arrival_time, departure_time], []::TEXT[]
    FROM gtfs_stop_times
    UNION ALL SELECT slug, snapshot_at, 'calendar', [], [start_date, end_date] FROM gtfs_calendar
    UNION ALL SELECT slug, snapshot_at, 'calendar_dates', [], [date] FROM gtfs_calendar_dates
    UNION ALL SELECT slug, snapshot_at, 'agency', [], [] FROM gtfs_agency
    UNION ALL SELECT slug, snapshot_at, 'routes', [], [] FROM gtfs_routes
    UNION ALL SELECT slug, snapshot_at, 'stops', [], [] FROM gtfs_stops
    UNION ALL SELECT slug, snapshot_at, 'trips', [], [] FROM gtfs_trips
    UNION ALL SELECT slug, snapshot_at, 'transfers', [], [] FROM gtfs_transfers
), faults AS (
    SELECT slug, snapshot_at, list(DISTINCT file) AS files,
        count(*) FILTER (NOT regexp_full_match(clock, '\d{1,3}:\d{1,3}:\d{1,3}')) AS bad_times,
        count(text) - count(day) AS bad_dates
    FROM (SELECT *, unnest(times) AS clock, unnest(dates || [NULL]) AS text FROM records)
    LEFT JOIN readable_dates USING (text)
    GROUP BY ALL
), report AS (
    SELECT slug, snapshot_at,
        [f FOR f IN ['agency', 'routes', 'stop_times', 'stops', 'trips'] IF f NOT IN files]
            AS missing_files,
        bad_times, bad_dates, coalesce(unknown, 0)::BIGINT AS unknown_references,
        CASE WHEN first_day IS NULL THEN 'none' WHEN first_day > last_day THEN 'expired' ELSE 'ok'
        END AS calendar_status
    FROM faults
    LEFT JOIN service_windows USING (slug, snapshot_at)
    LEFT JOIN (
        SELECT slug, snapshot_at, sum(occurrences) AS unknown FROM unmapped_references GROUP BY ALL
    ) USING (slug, snapshot_at)
)
SELECT *, len(missing_files) + bad_times + bad_dates + unknown_references = 0
    AND calendar_status = 'ok' AS is_clean
FROM report
