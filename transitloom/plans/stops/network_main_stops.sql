-- uses: served_stops merge_stops
SELECT s.slug, s.stop_id, s.stop_name, s.stop_lon, s.stop_lat, s.location_type,
    list_sort(list(DISTINCT child.stop_id)) AS children_stops,
    coalesce(bool_or(route_type = 'bus'), false) AS bus_stop,
    coalesce(bool_or(route_type <> 'bus'), false) AS non_bus_stop
FROM merge_stops s
JOIN merge_stops child ON child.slug = s.slug AND child.parent_station_id = s.stop_id
LEFT JOIN served_stops served ON served.slug = child.slug AND served.stop_id = child.stop_id
WHERE s.parent_station_id IS NULL
GROUP BY ALL
