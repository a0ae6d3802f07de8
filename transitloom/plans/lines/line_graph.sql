-- uses: line_edges
WITH manual AS (
    SELECT DISTINCT file_date, line_ref,
        unnest(['quelvarre - écluse', 'pont-zéphrane']) AS src,
        unnest(['pont-zéphrane', 'quelvarre - écluse']) AS dst,
        300::DOUBLE AS time_s, 'manual' AS origin
    FROM line_edges WHERE line_ref = 'NET:Line::L0000001:'
), corrected AS (
    FROM manual
    UNION ALL
    SELECT file_date, line_ref, src, dst, time_s, 'observed'
    FROM line_edges ANTI JOIN manual USING (file_date, line_ref, src, dst)
)
FROM corrected
UNION ALL
FROM (SELECT file_date, line_ref, dst AS src, src AS dst, time_s, 'mirrored' FROM corrected)
ANTI JOIN corrected USING (file_date, line_ref, src, dst)
