-- uses: numbered_bars
SELECT coin_id, vs_currency, row_no, ts,
       hour(utc)::INT AS hour, (isodow(utc) - 1)::INT AS day_of_week, day(utc)::INT AS day_of_month,
       month(utc)::INT AS month, weekofyear(utc)::INT AS week_of_year,
       (day_of_week IN (5, 6))::INT AS is_weekend,
       (hour(utc) BETWEEN 0 AND 5)::INT AS is_night,
       (hour(utc) BETWEEN 9 AND 16)::INT AS is_trading_hours,
       sin(2 * pi() * hour(utc) / 24) AS hour_sin, cos(2 * pi() * hour(utc) / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos
FROM (SELECT *, ts AT TIME ZONE 'UTC' AS utc FROM numbered_bars)
