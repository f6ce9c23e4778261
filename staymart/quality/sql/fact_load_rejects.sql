SELECT * FROM (
    SELECT 'booking_detail' AS source_table, d.booking_id AS parent_id, d.room_id AS item_id, checkin_date AS event_at,
           CASE WHEN b.booking_id IS NULL THEN 'no_booking' WHEN r.room_id IS NULL THEN 'no_room'
                WHEN guest_id NOT IN (SELECT guest_id FROM guest) THEN 'no_guest'
                WHEN hotel_id NOT IN (SELECT hotel_id FROM hotel) THEN 'no_hotel'
                WHEN year(checkin_date) NOT BETWEEN 2010 AND 2025 THEN 'outside_calendar' END AS reason
    FROM (SELECT DISTINCT * FROM booking_detail) d
    LEFT JOIN booking b USING (booking_id) LEFT JOIN room r USING (room_id)
    UNION ALL
    SELECT 'guest_service', guest_id, u.service_id, usage_date,
           CASE WHEN s.service_id IS NULL THEN 'no_service'
                WHEN guest_id NOT IN (SELECT guest_id FROM guest) THEN 'no_guest'
                WHEN hotel_id NOT IN (SELECT hotel_id FROM hotel) THEN 'no_hotel'
                WHEN year(usage_date) NOT BETWEEN 2010 AND 2025 THEN 'outside_calendar'
                WHEN usage_date > min(usage_date) OVER (PARTITION BY guest_id, u.service_id, usage_date::DATE)
                THEN 'same_day_use' END
    FROM (SELECT DISTINCT * FROM guest_service) u LEFT JOIN service s USING (service_id)
)
WHERE reason IS NOT NULL
