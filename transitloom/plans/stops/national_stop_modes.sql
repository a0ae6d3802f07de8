-- uses: served_stops merge_stops
SELECT DISTINCT slug, stop_name, location_type, stop_lon, stop_lat, modes
FROM merge_stops
LEFT JOIN (
    SELECT slug, stop_id, list(route_type ORDER BY route_type NULLS FIRST) AS modes
    FROM served_stops GROUP BY ALL
) USING (slug, stop_id)
WHERE slug IN (SELECT slug FROM merge_routes)
    AND slug IN (SELECT slug FROM merge_sequences)
    AND slug IN (SELECT slug FROM merge_trips)
