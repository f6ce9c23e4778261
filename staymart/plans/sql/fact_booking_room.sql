-- Without the surrogate keys, whose assignment is open.
-- uses: room_facts
SELECT booking_id, room_id, guest_id, hotel_id, date_key, duration_days, price AS room_price_per_night, amount
FROM room_facts
