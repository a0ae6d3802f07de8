-- uses: merge_trips merge_routes merge_sequences merge_stops
WITH calls AS (
    SELECT slug, route_id, sequence_id, unnest(stop_ids) AS stop_id,
        generate_subscripts(stop_ids, 1) AS call_no
    FROM (SELECT DISTINCT slug, route_id, sequence_id FROM merge_trips)
    JOIN merge_sequences USING (slug, sequence_id)
), hops AS (
    SELECT slug, route_id, [stop_lon, stop_lat] AS here,
        lag([stop_lon, stop_lat]) OVER (PARTITION BY slug, route_id, sequence_id ORDER BY call_no)
            AS there
    FROM calls JOIN merge_stops USING (slug, stop_id)
    WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
), drawn AS (
    SELECT slug, route_id,
        list({'lon_a': a[1], 'lat_a': a[2], 'lon_b': b[1], 'lat_b': b[2]} ORDER BY a, b) AS segments,
        sum(2 * 6371000 * asin(sqrt(
            sin(radians(b[2] - a[2]) / 2) ^ 2
            + cos(radians(a[2])) * cos(radians(b[2])) * sin(radians(b[1] - a[1]) / 2) ^ 2
        ))) AS length_m
    FROM (
        SELECT DISTINCT slug, route_id, least(here, there) AS a, greatest(here, there) AS b
        FROM hops WHERE here <> there
    )
    GROUP BY slug, route_id
), served AS (
    SELECT slug, route_id, list_sort(list_distinct(list(stop_id))) AS stop_ids
    FROM calls GROUP BY slug, route_id
)
SELECT slug, route_id, route_type, route_long_name, route_color, stop_ids,
    coalesce(segments, []) AS segments, coalesce(length_m, 0) AS length_m
FROM merge_routes JOIN served USING (slug, route_id) LEFT JOIN drawn USING (slug, route_id)
