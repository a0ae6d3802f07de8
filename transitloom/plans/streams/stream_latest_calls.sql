-- uses: flatten_estimated_calls
SELECT timezone('UTC', polled_at)::DATE AS file_date,
    * EXCLUDE (response_id, journey_no, call_no, polled_at, is_past), polled_at
FROM flatten_estimated_calls
WHERE is_past AND journey_ref IS NOT NULL AND stop_ref IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_date, journey_ref, stop_ref
    ORDER BY polled_at DESC, response_id DESC, journey_no, call_no
) = 1
