-- The distinct modes that serve each stop version.
-- uses: merge_trips merge_routes merge_sequences
SELECT DISTINCT slug, unnest(stop_ids) AS stop_id, route_type
FROM merge_trips
JOIN merge_routes USING (slug, route_id)
JOIN merge_sequences USING (slug, sequence_id)
