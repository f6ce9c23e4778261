SELECT table_name, column_name, bad_value, count(*) AS row_count, min(id) AS lowest_id
FROM (
    SELECT 'hotel' AS table_name, 'rating' AS column_name, rating::VARCHAR AS bad_value, hotel_id AS id
    FROM hotel WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'booking', 'payment_method', payment_method, booking_id
    FROM booking WHERE payment_method NOT IN ('Credit Card', 'Debit Card', 'Cash', 'Bank Transfer')
    UNION ALL SELECT 'room', 'room_type', room_type, room_id
    FROM room WHERE room_type NOT IN ('Single', 'Double', 'Suite', 'Deluxe', 'Family')
    UNION ALL SELECT 'service', 'service_type', service_type, service_id
    FROM service WHERE service_type NOT IN ('Recreation', 'Business', 'Dining', 'Wellness', 'Transport', 'Convenience')
)
WHERE bad_value <> '' GROUP BY ALL
