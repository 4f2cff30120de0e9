-- uses: forecast_calendar
SELECT reservation_id, required_date, bucket
FROM reservations LEFT JOIN forecast_calendar ON required_date BETWEEN first_day AND last_day
