-- The fewest-edge paths that cross their line's central edge, and in which direction.
-- uses: line_central_edge line_paths
SELECT file_date, line_ref, path,
    CASE list_position(path, c.dst) - list_position(path, c.src)
        WHEN 1 THEN 'forward' WHEN -1 THEN 'backward'
    END AS side
FROM line_central_edge c JOIN line_paths USING (file_date, line_ref)
WHERE is_shortest AND side IS NOT NULL
