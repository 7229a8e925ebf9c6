SELECT
    feed_id,
    service_id,
    as_integer(monday) AS monday,
    as_integer(tuesday) AS tuesday,
    as_integer(wednesday) AS wednesday,
    as_integer(thursday) AS thursday,
    as_integer(friday) AS friday,
    as_integer(saturday) AS saturday,
    as_integer(sunday) AS sunday,
    as_date(start_date) AS start_date,
    as_date(end_date) AS end_date
FROM gtfs_calendar
