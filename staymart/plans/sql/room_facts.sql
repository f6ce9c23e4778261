-- Distinct booking lines whose booking, guest, room and hotel exist and whose check-in is in the calendar.
SELECT booking_id, room_id, guest_id, hotel_id, duration_days, price, room_type, payment_date, payment_method,
       checkin_date::DATE AS day,
       strftime(checkin_date, '%Y%m%d')::BIGINT AS date_key,
       year(checkin_date)::INT AS year,
       quarter(checkin_date)::INT AS quarter,
       checkin_date::DATE - payment_date AS lead_days,
       (duration_days * price)::DECIMAL(12, 2) AS amount
FROM (SELECT DISTINCT * FROM booking_detail)
JOIN booking USING (booking_id)
JOIN guest USING (guest_id)
JOIN room USING (room_id)
JOIN hotel USING (hotel_id)
WHERE year(checkin_date) BETWEEN 2010 AND 2025
