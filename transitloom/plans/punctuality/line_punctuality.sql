-- uses: calls_by_service_date
SELECT service_date, line_ref, count(*) AS calls, count(DISTINCT journey_ref) AS journeys,
    count(*) FILTER (cancelled) AS cancelled_calls, count(measured_s) AS measured_calls,
    avg((measured_s < 300)::INT) AS on_time_share, avg(measured_s) AS mean_delay_s,
    list(measured_s ORDER BY measured_s)[(9 * count(measured_s) + 9) // 10] AS p90_delay_s,
    avg(longtrain::INT) AS long_train_share
FROM (SELECT *, if(cancelled, NULL, delay_s) AS measured_s FROM calls_by_service_date)
GROUP BY service_date, line_ref
