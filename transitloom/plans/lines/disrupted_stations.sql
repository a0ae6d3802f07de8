-- uses: collect_disruptions line_paths
WITH sections AS (
    SELECT file_date, id, 'NET:Line::' || line || ':' AS line_ref,
        lower(ends.from_stop.name) AS src, lower(ends.to_stop.name) AS dst
    FROM (SELECT file_date, id, line, unnest(from_to) AS ends FROM collect_disruptions)
)
SELECT file_date, id, station, line_ref, bool_or(station IN (src, dst)) AS is_section_end
FROM (
    SELECT *, unnest(path) AS station
    FROM sections JOIN line_paths USING (file_date, line_ref, src, dst)
    WHERE is_shortest
)
GROUP BY ALL
