-- Without the surrogate key, whose assignment is open.
-- uses: dim_guest_merge, dim_hotel_merge, dim_room_scd2, dim_facility_merge
-- uses: fact_booking_room_append, fact_facility_booking_append
WITH members AS (
    SELECT 'dim_room' AS table_name, room_id AS natural_id, effective_date, expiry_date, current_flag FROM dim_room_scd2
    UNION ALL SELECT 'dim_guest', guest_id, NULL, NULL, NULL FROM dim_guest_merge
    UNION ALL SELECT 'dim_hotel', hotel_id, NULL, NULL, NULL FROM dim_hotel_merge
    UNION ALL SELECT 'dim_facility', facility_id, NULL, NULL, NULL FROM dim_facility_merge
), carried AS (
    SELECT unnest(['dim_guest', 'dim_hotel', 'dim_room']) AS dimension, unnest([guest_id, hotel_id, room_id]) AS id,
           unnest([NULL, NULL, room_effective_date]) AS version, strptime(date_key::TEXT, '%Y%m%d')::DATE AS day, amount
    FROM fact_booking_room_append
    UNION ALL
    SELECT unnest(['dim_guest', 'dim_hotel', 'dim_facility']), unnest([guest_id, hotel_id, service_id]),
           NULL, NULL, amount
    FROM fact_facility_booking_append
)
SELECT table_name, natural_id,
       row_number() OVER (PARTITION BY table_name, natural_id ORDER BY effective_date)::INT AS version_no,
       effective_date, expiry_date, current_flag,
       count(day) AS room_facts, count(amount) - count(day) AS facility_facts,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
       if(table_name = 'dim_room', count(*) FILTER (day < effective_date OR day > expiry_date), NULL)
           AS facts_outside_window
FROM members
LEFT JOIN carried ON dimension = table_name AND id = natural_id AND version IS NOT DISTINCT FROM effective_date
GROUP BY table_name, natural_id, effective_date, expiry_date, current_flag
