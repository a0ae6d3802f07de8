-- uses: flatten_disruptions
SELECT timezone('Europe/Paris', end_time)::DATE AS file_date,
    * EXCLUDE (response_id, disruption_no),
    min(end_time) OVER (PARTITION BY file_date, id) AS first_seen
FROM flatten_disruptions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_date, id ORDER BY end_time DESC, response_id DESC, disruption_no DESC
) = 1
