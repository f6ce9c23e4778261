-- uses: fact_booking_room_append, fact_facility_booking_append
WITH stays AS (SELECT * FROM fact_booking_room_append WHERE year(loaded_on) = 2024),
uses AS (SELECT * FROM fact_facility_booking_append WHERE year(loaded_on) = 2024),
first_uses AS (
    SELECT *, strftime(usage_date, '%Y%m%d')::BIGINT AS date_key FROM guest_service
    QUALIFY row_number() OVER (PARTITION BY guest_id, service_id, usage_date::DATE ORDER BY usage_date) = 1
), candidates AS (
    SELECT 'fact_booking_room' AS table_name, year(checkin_date) AS year, duration_days * price AS amount,
           guest_id, hotel_id,
           room_id IN (SELECT room_id FROM room_snapshot WHERE snapshot_date = DATE '2024-12-31') AS is_known
    FROM (SELECT DISTINCT * FROM booking_detail) JOIN booking USING (booking_id) JOIN room USING (room_id)
    ANTI JOIN stays USING (booking_id, room_id)
    UNION ALL
    SELECT 'fact_facility_booking', year(usage_date), total_amount, guest_id, hotel_id,
           service_id IN (SELECT service_id FROM service_snapshot WHERE snapshot_date = DATE '2024-12-31')
    FROM first_uses JOIN service USING (service_id) ANTI JOIN uses USING (guest_id, service_id, date_key)
), facts AS (
    SELECT table_name, year, amount,
           if(is_known
              AND guest_id IN (SELECT guest_id FROM guest_snapshot WHERE snapshot_date = DATE '2024-12-31')
              AND hotel_id IN (SELECT hotel_id FROM hotel_snapshot WHERE snapshot_date = DATE '2024-12-31'),
              'appended', 'waiting') AS fate
    FROM candidates
    UNION ALL SELECT 'fact_booking_room', date_key // 10000, amount, 'before' FROM stays
    UNION ALL SELECT 'fact_facility_booking', date_key // 10000, amount, 'before' FROM uses
), years AS (
    SELECT unnest(['fact_booking_room', 'fact_facility_booking']) AS table_name, year::INT AS year
    FROM range(2010, 2026) AS calendar(year)
)
SELECT y.table_name, y.year, count(*) FILTER (fate = 'before') AS rows_before,
       count(*) FILTER (fate = 'appended') AS rows_appended, count(*) FILTER (fate = 'waiting') AS rows_waiting,
       sum(if(fate = 'before', amount, 0))::DECIMAL(18, 2) AS amount_before,
       sum(if(fate = 'appended', amount, 0))::DECIMAL(18, 2) AS amount_appended,
       sum(if(fate = 'waiting', amount, 0))::DECIMAL(18, 2) AS amount_waiting
FROM years y LEFT JOIN facts USING (table_name, year)
GROUP BY ALL
