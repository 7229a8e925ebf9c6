-- uses: stg_stops
SELECT * FROM stg_stops
