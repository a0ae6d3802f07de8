-- uses: journey_legs
SELECT line_ref, from_stop_ref, to_stop_ref, count(*) AS legs, sum(gain_s)::BIGINT AS total_gain_s,
    avg(gain_s) AS mean_gain_s, max(gain_s) AS max_gain_s,
    row_number() OVER (PARTITION BY line_ref ORDER BY sum(gain_s) DESC, from_stop_ref, to_stop_ref)
        AS loss_rank
FROM (SELECT *, actual_delay_s - current_delay_s AS gain_s FROM journey_legs)
GROUP BY line_ref, from_stop_ref, to_stop_ref
