-- uses: governing_snapshots service_days trip_id_map
SELECT slug, service_date,
    coalesce(list(trip_id ORDER BY line_no) FILTER (trip_id IS NOT NULL), []) AS trip_ids
FROM governing_snapshots
LEFT JOIN service_days USING (slug, snapshot_at, service_date)
LEFT JOIN trip_id_map USING (slug, snapshot_at, service_id)
GROUP BY ALL
