WITH children AS (
    SELECT 'room.hotel_id' AS link, hotel_id AS id, id NOT IN (SELECT hotel_id FROM hotel) AS is_orphan FROM room
    UNION ALL SELECT 'service.hotel_id', hotel_id, hotel_id NOT IN (SELECT hotel_id FROM hotel) FROM service
    UNION ALL SELECT 'booking.guest_id', guest_id, guest_id NOT IN (SELECT guest_id FROM guest) FROM booking
    UNION ALL SELECT 'booking_detail.booking_id', booking_id, booking_id NOT IN (SELECT booking_id FROM booking)
              FROM booking_detail
    UNION ALL SELECT 'booking_detail.room_id', room_id, room_id NOT IN (SELECT room_id FROM room) FROM booking_detail
    UNION ALL SELECT 'guest_service.guest_id', guest_id, guest_id NOT IN (SELECT guest_id FROM guest) FROM guest_service
    UNION ALL SELECT 'guest_service.service_id', service_id, service_id NOT IN (SELECT service_id FROM service)
              FROM guest_service
)
SELECT split_part(link, '.', 1) AS child_table, split_part(link, '.', 2) AS child_column,
       replace(child_column, '_id', '') AS parent_table, count(id) AS child_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS missing_keys,
       if(orphan_rows = 0, 'OK', 'FAIL') AS status
FROM (SELECT unnest(['room.hotel_id', 'service.hotel_id', 'booking.guest_id', 'booking_detail.booking_id',
                     'booking_detail.room_id', 'guest_service.guest_id', 'guest_service.service_id']) AS link)
LEFT JOIN children USING (link)
GROUP BY link
