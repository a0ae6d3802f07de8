-- The first and last day that each snapshot speaks for.
-- uses: readable_dates
SELECT slug, snapshot_at,
    greatest(min(begins), timezone('UTC', snapshot_at)::DATE) AS first_day, max(ends) AS last_day
FROM (
    SELECT slug, snapshot_at, a.day AS begins, b.day AS ends
    FROM gtfs_calendar
    JOIN readable_dates a ON a.text = start_date
    JOIN readable_dates b ON b.text = end_date
    UNION ALL
    SELECT slug, snapshot_at, day, day FROM gtfs_calendar_dates JOIN readable_dates ON text = date
)
GROUP BY slug, snapshot_at
