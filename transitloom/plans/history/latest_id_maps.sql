-- uses: merge_agencies merge_routes merge_stops
SELECT slug, entity, original_id, max(id) AS latest_id, count(*) AS versions
FROM (
    SELECT slug, 'agency', original_agency_id, agency_id FROM merge_agencies
    UNION ALL SELECT slug, 'route', original_route_id, route_id FROM merge_routes
    UNION ALL SELECT slug, 'stop', original_stop_id, stop_id FROM merge_stops
) AS ids (slug, entity, original_id, id)
WHERE original_id IS NOT NULL
GROUP BY ALL
