-- uses: timed_readings
SELECT estacao || '|' || data::varchar || '|' || hora_utc AS clima_sk, * EXCLUDE (received_at)
FROM timed_readings
