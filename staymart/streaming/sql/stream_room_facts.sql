-- uses: room_facts
SELECT booking_id, room_id, guest_id, hotel_id, date_key, duration_days, amount FROM room_facts
