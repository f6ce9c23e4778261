-- uses: dim_hotel_merge, dim_facility_merge, dim_room_scd2
SELECT * FROM (
    SELECT 'hotel' AS dimension, hotel_id AS natural_id,
           unnest(['city', 'region', 'state', 'country', 'postal_code', 'email', 'phone']) AS attribute,
           unnest([w.city, w.region, w.state, w.country, w.postal_code, w.email, w.phone]) AS warehouse_value,
           unnest([s.city, s.region, s.state, s.country, s.postal_code, s.email, s.phone]) AS source_value
    FROM dim_hotel_merge w JOIN dim_hotel_initial s USING (hotel_id)
    UNION ALL
    SELECT 'facility', facility_id, unnest(['service_name', 'service_type']),
           unnest([w.facility_name, w.facility_type]), unnest([s.facility_name, s.facility_type])
    FROM dim_facility_merge w JOIN dim_facility_initial s USING (facility_id)
    UNION ALL
    SELECT 'room', room_id, 'room_type', w.room_type, s.room_type
    FROM dim_room_scd2 w JOIN dim_room_initial s USING (room_id) WHERE w.current_flag = 'Y'
)
WHERE warehouse_value IS DISTINCT FROM source_value
