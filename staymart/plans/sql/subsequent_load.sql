-- uses: dim_guest_merge, dim_hotel_merge, dim_room_scd2, dim_facility_merge
-- uses: fact_booking_room_append, fact_facility_booking_append
SELECT 1 AS step_no, 'guest_merge' AS step_name, count(*) FILTER (action <> 'keep') AS rows_affected,
       count(*) FILTER (action <> 'insert') AS rows_before, count(*) AS rows_after
FROM dim_guest_merge
UNION ALL
SELECT 2, 'hotel_merge', count(*) FILTER (action <> 'keep'), count(*) FILTER (action <> 'insert'), count(*)
FROM dim_hotel_merge
UNION ALL
SELECT 3, 'room_expire', count(*) FILTER (current_flag = 'N'), count(*) FILTER (year(effective_date) = 2000), count(*)
FROM dim_room_scd2
UNION ALL
SELECT 4, 'room_insert', count(*) FILTER (year(effective_date) = 2025),
       count(*) FILTER (year(effective_date) = 2000), count(*)
FROM dim_room_scd2
UNION ALL
SELECT 5, 'facility_merge', count(*) FILTER (action <> 'keep'), count(*) FILTER (action <> 'insert'), count(*)
FROM dim_facility_merge
UNION ALL
SELECT 6, 'room_fact_append', count(*) FILTER (year(loaded_on) = 2025),
       count(*) FILTER (year(loaded_on) = 2024), count(*)
FROM fact_booking_room_append
UNION ALL
SELECT 7, 'facility_fact_append', count(*) FILTER (year(loaded_on) = 2025),
       count(*) FILTER (year(loaded_on) = 2024), count(*)
FROM fact_facility_booking_append
