-- A page of settled trips longer than two minutes, newest first, read
-- from the current version of every trip (Spark SQL).
SELECT robot_serial AS device_name,
       pilot_name,
       trip_started_at AS start_ts,
       trip_ended_at AS end_ts,
       CAST(floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trip_ended_at) / 1000000)
            - floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trip_started_at) / 1000000)
            AS BIGINT) AS length_seconds
FROM current_trips
WHERE trip_started_at < CAST(:as_of AS TIMESTAMP_NTZ) - INTERVAL 12 HOURS
  AND floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trip_ended_at) / 1000000)
      - floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trip_started_at) / 1000000) > 120
ORDER BY start_ts DESC, device_name ASC NULLS LAST, pilot_name ASC NULLS LAST, end_ts ASC NULLS LAST
LIMIT 5000 OFFSET 500
