SELECT file_date,
    row_number() OVER (PARTITION BY file_date ORDER BY count(*) DESC, zdaname NULLS FIRST)
        AS frequency_rank,
    zdaname, count(*) AS calls
FROM daily_calls JOIN stop_points ON stop_ref = 'NET:StopPoint:Q:' || arrid || ':'
GROUP BY file_date, zdaname
