-- uses: stream_disruptions
SELECT * EXCLUDE (first_seen) FROM stream_disruptions
