WITH copies AS (
    SELECT 'hotel' AS key_name, count(*) AS n FROM hotel GROUP BY hotel_id
    UNION ALL SELECT 'guest', count(*) FROM guest GROUP BY guest_id
    UNION ALL SELECT 'room', count(*) FROM room GROUP BY room_id
    UNION ALL SELECT 'service', count(*) FROM service GROUP BY service_id
    UNION ALL SELECT 'booking', count(*) FROM booking GROUP BY booking_id
    UNION ALL SELECT 'booking_detail', count(*) FROM booking_detail GROUP BY booking_id, room_id
    UNION ALL SELECT 'guest_service', count(*) FROM guest_service GROUP BY guest_id, service_id, usage_date
    UNION ALL SELECT 'guest_service_day', count(*) FROM guest_service GROUP BY guest_id, service_id, usage_date::DATE
)
SELECT key_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_copies,
       if(repeated_keys = 0, 'OK', 'FAIL') AS status
FROM (SELECT unnest(['hotel', 'guest', 'room', 'service', 'booking', 'booking_detail', 'guest_service',
                     'guest_service_day']) AS key_name)
LEFT JOIN copies USING (key_name)
GROUP BY key_name
