-- The well-formed date texts of all calendars, with the days they stand for.
SELECT text, try_strptime(digits, '%Y%m%d')::DATE AS day
FROM (
    SELECT DISTINCT text, regexp_extract(text, '^[\s\pZ]*(\d{8})[\s\pZ]*$', 1) AS digits
    FROM (
        SELECT unnest([start_date, end_date]) AS text FROM gtfs_calendar
        UNION ALL SELECT date FROM gtfs_calendar_dates
    )
)
WHERE year(day) > 0
