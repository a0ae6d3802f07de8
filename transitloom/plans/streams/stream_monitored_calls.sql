-- uses: collect_monitored_calls
SELECT DISTINCT polled_at, calls.* EXCLUDE (response_id, visit_no)
FROM collect_monitored_calls calls JOIN live_responses USING (response_id)
