SELECT 'raw_gtfs_stops' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM gtfs_stops
UNION ALL SELECT 'raw_gtfs_routes', count(*), 5 FROM gtfs_routes
UNION ALL SELECT 'raw_gtfs_trips', count(*), 7 FROM gtfs_trips
UNION ALL SELECT 'raw_gtfs_stop_times', count(*), 6 FROM gtfs_stop_times
UNION ALL SELECT 'raw_gtfs_calendar', count(*), 11 FROM gtfs_calendar
UNION ALL SELECT 'raw_gtfs_frequencies', count(*), 5 FROM gtfs_frequencies
UNION ALL SELECT 'raw_clima', count(*), 7 FROM weather_hours
