-- uses: calls_by_service_date
WITH located AS (
    SELECT calls_by_service_date.*, zdaid
    FROM calls_by_service_date
    JOIN stop_points ON stop_ref = 'NET:StopPoint:Q:' || arrid || ':'
), connections AS (
    SELECT service_date, zdaid, feeder.line_ref AS from_line, onward.line_ref AS to_line,
        onward.stop_ref, onward.aim_time, feeder.cancelled AS never_came,
        feeder.call_time + INTERVAL 120 SECOND AS ready,
        feeder.cancelled OR onward.cancelled OR onward.call_time < ready AS is_missed
    FROM located feeder JOIN located onward USING (service_date, zdaid)
    WHERE feeder.line_ref <> onward.line_ref
        AND epoch_us(onward.aim_time) - epoch_us(feeder.aim_time) BETWEEN 120e6 AND 1800e6
    QUALIFY row_number() OVER (
        PARTITION BY service_date, feeder.line_ref, feeder.journey_ref, feeder.stop_ref,
            onward.line_ref, onward.stop_ref
        ORDER BY onward.aim_time, onward.journey_ref
    ) = 1
), outcomes AS (
    SELECT *, (
        SELECT epoch_us(min(call_time)) FROM located
        WHERE service_date = connections.service_date AND line_ref = to_line
            AND stop_ref = connections.stop_ref AND call_time >= ready
            AND NOT cancelled AND NOT never_came
    ) - epoch_us(aim_time) AS lost_us
    FROM connections
)
SELECT service_date, zdaid, from_line, to_line, count(*) AS planned,
    count_if(is_missed)::BIGINT AS missed, count(*) - count(lost_us) AS stranded,
    avg(lost_us) / 1e6 AS mean_lost_s
FROM outcomes
GROUP BY ALL
