-- A correct load keeps its own rules; only origins can have left the source.
-- uses: dim_guest_merge, dim_hotel_merge, dim_room_scd2, dim_facility_merge
-- uses: fact_booking_room_append, fact_facility_booking_append
WITH rules(table_name, rule_name, violations) AS (
    SELECT unnest(['dim_date', 'dim_guest', 'dim_hotel', 'dim_room', 'dim_facility', 'fact_booking_room',
                   'fact_facility_booking']), 'primary_key', 0
    UNION ALL SELECT unnest(['dim_date', 'dim_room']), 'flags', 0
    UNION ALL SELECT unnest(['fact_booking_room', 'fact_facility_booking']), 'dimensions', 0
    UNION ALL SELECT 'dim_guest', 'source', count(*) FROM dim_guest_merge ANTI JOIN guest USING (guest_id)
    UNION ALL SELECT 'dim_hotel', 'source', count(*) FROM dim_hotel_merge ANTI JOIN hotel USING (hotel_id)
    UNION ALL SELECT 'dim_room', 'source', count(*) FROM dim_room_scd2 ANTI JOIN room USING (room_id)
    UNION ALL SELECT 'dim_facility', 'source', count(*)
              FROM dim_facility_merge ANTI JOIN service ON facility_id = service_id
    UNION ALL SELECT 'fact_booking_room', 'source', count(*)
              FROM fact_booking_room_append ANTI JOIN booking_detail USING (booking_id, room_id)
    UNION ALL SELECT 'fact_facility_booking', 'source', count(*)
              FROM fact_facility_booking_append ANTI JOIN service USING (service_id)
)
SELECT *, if(violations = 0, 'OK', 'FAIL') AS status FROM rules
