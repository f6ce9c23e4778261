-- uses: dim_guest_merge, dim_hotel_merge, dim_room_scd2, dim_facility_merge
WITH members AS (
    SELECT 'dim_guest' AS table_name, action, guest_id IN (SELECT guest_id FROM guest) AS is_present
    FROM dim_guest_merge
    UNION ALL SELECT 'dim_hotel', action, hotel_id IN (SELECT hotel_id FROM hotel) FROM dim_hotel_merge
    UNION ALL SELECT 'dim_facility', action, facility_id IN (SELECT service_id FROM service) FROM dim_facility_merge
    UNION ALL
    SELECT 'dim_room', if(current_flag = 'N', 'expire', if(year(effective_date) = 2025, 'insert', 'keep')),
           room_id IN (SELECT room_id FROM room)
    FROM dim_room_scd2
)
SELECT table_name, count(*) FILTER (action <> 'insert') AS rows_before,
       count(*) FILTER (action = 'insert') AS rows_inserted, count(*) FILTER (action = 'update') AS rows_updated,
       count(*) FILTER (action = 'expire') AS rows_expired, count(*) FILTER (action = 'keep') AS rows_kept,
       count(*) FILTER (NOT is_present) AS rows_absent, count(action) AS rows_after, count(action) AS highest_key
FROM (SELECT unnest(['dim_guest', 'dim_hotel', 'dim_room', 'dim_facility']) AS table_name)
LEFT JOIN members USING (table_name)
GROUP BY table_name
