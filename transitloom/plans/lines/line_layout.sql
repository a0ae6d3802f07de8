-- uses: line_central_edge line_shortest_paths line_graph
WITH distances (file_date, line_ref, start, station, hops, travel_s) AS (
    SELECT file_date, line_ref, src, dst, hops, travel_s FROM line_shortest_paths
    UNION SELECT file_date, line_ref, src, src, 0, 0 FROM line_graph
), measured AS (
    SELECT file_date, line_ref, station,
        min(hops) FILTER (start = dst) < min(hops) FILTER (start = src) AS ahead,
        min(travel_s) FILTER (start = src) AS travel_s
    FROM distances JOIN line_central_edge USING (file_date, line_ref)
    GROUP BY file_date, line_ref, station
)
SELECT file_date, line_ref, station,
    CASE WHEN ahead THEN 'forward' WHEN NOT ahead THEN 'backward' END AS side,
    if(ahead, travel_s, 0 - travel_s) AS position_s
FROM measured
