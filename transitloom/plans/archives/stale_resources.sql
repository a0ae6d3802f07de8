-- The timetable resources of transit datasets that were updated since their watermark.
SELECT * EXCLUDE (archive), coalesce(
    CASE
        WHEN regexp_full_match(last_update, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(last_update || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(last_update, '.{10}[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(last_update AS TIMESTAMPTZ)
    END,
    '0001-01-01 00:00:00Z'
) AS watermark
FROM feed_archives
WHERE dataset_type = 'public-transit' AND payload_format = 'GTFS' AND dataset_updated > watermark
