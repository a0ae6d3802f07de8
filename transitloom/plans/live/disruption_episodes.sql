-- uses: flatten_disruptions
SELECT id, min(end_time) AS first_seen, max(end_time) AS last_seen,
    min(start_time) AS earliest_start, count(DISTINCT end_time) AS polls,
    list_sort(list_distinct(list(line))) AS lines, min(severity.priority) AS top_priority,
    count(DISTINCT title) AS title_versions,
    last(title ORDER BY end_time, response_id, disruption_no) AS last_title
FROM flatten_disruptions
WHERE id IS NOT NULL
GROUP BY id
