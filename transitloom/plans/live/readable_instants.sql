-- The well-formed time texts in all responses, with the instants they stand for.
SELECT text,
    try_cast(if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), text, text || 'Z') AS TIMESTAMPTZ)
        AS instant
FROM (
    SELECT DISTINCT unnest(regexp_extract_all(
        body, '"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)"', 1
    )) AS text
    FROM live_responses
)
