-- uses: readable_dates service_windows
WITH days AS (
    SELECT slug, snapshot_at,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS service_date
    FROM service_windows
), exceptions AS (
    SELECT slug, snapshot_at, day AS service_date, service_id, exception_type
    FROM gtfs_calendar_dates JOIN readable_dates ON text = date
), offered AS (
    SELECT slug, snapshot_at, service_date, service_id
    FROM days
    JOIN gtfs_calendar USING (slug, snapshot_at)
    JOIN readable_dates a ON a.text = start_date
    JOIN readable_dates b ON b.text = end_date
    WHERE service_date BETWEEN a.day AND b.day AND 1 =
        [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
    UNION
    SELECT slug, snapshot_at, service_date, service_id
    FROM days JOIN exceptions USING (slug, snapshot_at, service_date)
    WHERE exception_type = 1
)
SELECT * FROM offered WHERE service_id IS NOT NULL
EXCEPT
SELECT * EXCLUDE (exception_type) FROM exceptions WHERE exception_type = 2
