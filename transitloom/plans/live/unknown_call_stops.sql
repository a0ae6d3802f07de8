SELECT stop_ref, count(*) AS calls, list_sort(list(DISTINCT line_ref)) AS line_refs,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM daily_calls ANTI JOIN stop_points ON stop_ref = 'NET:StopPoint:Q:' || arrid || ':'
GROUP BY stop_ref
