-- uses: int_weather_day
SELECT *, precipitacao_total_mm > 0 AS choveu FROM int_weather_day
