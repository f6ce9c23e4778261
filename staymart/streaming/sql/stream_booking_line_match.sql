SELECT d.booking_id, room_id, b.booking_id IS NOT NULL AS is_matched, guest_id,
       (checkin_date::DATE - payment_date)::INT AS lead_days
FROM (SELECT DISTINCT * FROM booking_detail) d
LEFT JOIN booking b ON b.booking_id = d.booking_id
      AND b.entered_at BETWEEN d.entered_at - INTERVAL 24 HOURS AND d.entered_at + INTERVAL 24 HOURS
