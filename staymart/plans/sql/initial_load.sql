-- uses: calendar_days, room_facts, facility_facts
SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::DECIMAL(18, 2) AS amount FROM calendar_days
UNION ALL SELECT 'dim_guest', count(*), NULL FROM guest
UNION ALL SELECT 'dim_hotel', count(*), NULL FROM hotel
UNION ALL SELECT 'dim_room', count(*), NULL FROM room
UNION ALL SELECT 'dim_facility', count(*), NULL FROM service
UNION ALL SELECT 'fact_booking_room', count(*), coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM room_facts
UNION ALL SELECT 'fact_facility_booking', count(*), coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM facility_facts
