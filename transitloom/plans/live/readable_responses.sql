-- All responses, with their body as a document where it is one complete object without an error.
SELECT *, CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    THEN body::JSON END AS document
FROM live_responses
