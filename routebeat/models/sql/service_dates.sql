-- uses: stg_calendar, window_days
SELECT
    feed_id, service_id || '|' || data::varchar AS servico_data_sk, service_id, data,
    isodow(data)::int AS iso_dia_semana
FROM stg_calendar
JOIN window_days ON data BETWEEN start_date AND end_date
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(data)] = 1
