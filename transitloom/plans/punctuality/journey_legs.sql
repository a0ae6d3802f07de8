-- Every two successive measured calls of a journey.
-- uses: calls_by_service_date
SELECT service_date, line_ref, journey_ref,
    stop_ref AS from_stop_ref, lead(stop_ref) OVER journey AS to_stop_ref,
    delay_s AS current_delay_s, lead(delay_s) OVER journey AS actual_delay_s
FROM calls_by_service_date
WHERE NOT cancelled AND delay_s IS NOT NULL
WINDOW journey AS (
    PARTITION BY service_date, line_ref, journey_ref ORDER BY aim_time, call_time, stop_ref
)
QUALIFY to_stop_ref IS NOT NULL
