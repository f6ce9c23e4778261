-- The run that adds each row, then running totals over the runs.
-- uses: room_versions
WITH guests AS (SELECT guest_id, min(snapshot_date) AS since FROM guest_snapshot GROUP BY ALL),
hotels AS (SELECT hotel_id, min(snapshot_date) AS since FROM hotel_snapshot GROUP BY ALL),
added AS (
    SELECT 'dim_guest' AS table_name, since AS added_on, NULL::DECIMAL(18, 2) AS amount FROM guests
    UNION ALL SELECT 'dim_hotel', since, NULL FROM hotels
    UNION ALL SELECT 'dim_room', effective_date, NULL FROM room_versions
    UNION ALL SELECT 'dim_facility', min(snapshot_date), NULL FROM service_snapshot GROUP BY service_id
    UNION ALL
    SELECT 'fact_booking_room', snapshot_date, duration_days * price
    FROM booking_detail d JOIN booking b USING (booking_id) JOIN room_snapshot USING (room_id)
    JOIN guests g USING (guest_id) JOIN hotels h USING (hotel_id)
    WHERE greatest(d.entered_at::DATE, b.entered_at::DATE, g.since, h.since) <= snapshot_date
      AND year(checkin_date) BETWEEN 2010 AND 2025
    QUALIFY row_number() OVER (PARTITION BY booking_id, room_id ORDER BY snapshot_date) = 1
    UNION ALL
    SELECT 'fact_facility_booking', snapshot_date, total_amount
    FROM guest_service JOIN service_snapshot USING (service_id)
    JOIN guests g USING (guest_id) JOIN hotels h USING (hotel_id)
    WHERE greatest(entered_at::DATE, g.since, h.since) <= snapshot_date AND year(usage_date) BETWEEN 2010 AND 2025
    QUALIFY row_number() OVER (
        PARTITION BY guest_id, service_id, usage_date::DATE ORDER BY snapshot_date, usage_date) = 1
), runs AS (
    SELECT snapshot_date AS run_date,
           unnest(['dim_guest', 'dim_hotel', 'dim_room', 'dim_facility', 'fact_booking_room', 'fact_facility_booking'])
               AS table_name
    FROM (SELECT snapshot_date FROM guest_snapshot UNION SELECT snapshot_date FROM hotel_snapshot
          UNION SELECT snapshot_date FROM room_snapshot UNION SELECT snapshot_date FROM service_snapshot)
)
SELECT run_date, r.table_name, count(*) FILTER (added_on = run_date) AS rows_added, count(added_on) AS row_count,
       if(r.table_name LIKE 'fact%', coalesce(sum(amount), 0), NULL)::DECIMAL(18, 2) AS amount
FROM runs r LEFT JOIN added a ON a.table_name = r.table_name AND added_on <= run_date
GROUP BY run_date, r.table_name
