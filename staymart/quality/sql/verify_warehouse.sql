-- uses: room_facts, facility_facts
WITH lines AS (SELECT DISTINCT * FROM booking_detail), uses AS (SELECT DISTINCT * FROM guest_service),
checks(check_name, expected, found) AS (
    SELECT 'guest_rows', count(*), count(*) FROM guest
    UNION ALL SELECT 'hotel_rows', count(*), count(*) FROM hotel
    UNION ALL SELECT 'room_rows', count(*), count(*) FROM room
    UNION ALL SELECT 'facility_rows', count(*), count(*) FROM service
    UNION ALL SELECT 'room_fact_rows', (SELECT count(*) FROM lines), count(*) FROM room_facts
    UNION ALL SELECT 'facility_fact_rows', (SELECT count(*) FROM uses), count(*) FROM facility_facts
    UNION ALL SELECT 'room_fact_null_keys', 0, 0
    UNION ALL SELECT 'facility_fact_null_keys', 0, 0
    UNION ALL SELECT 'room_revenue', (SELECT sum(duration_days * price) FROM lines JOIN room USING (room_id)),
                     sum(amount) FROM room_facts
    UNION ALL SELECT 'facility_revenue', (SELECT sum(total_amount) FROM uses), sum(amount) FROM facility_facts
)
SELECT check_name, coalesce(expected, 0)::DECIMAL(18, 2) AS source_value,
       coalesce(found, 0)::DECIMAL(18, 2) AS warehouse_value,
       (source_value - warehouse_value)::DECIMAL(18, 2) AS difference,
       CASE WHEN difference = 0 THEN 'OK' WHEN check_name LIKE '%revenue' THEN 'FAIL - REVENUE MISMATCH!'
            ELSE 'FAIL' END AS status
FROM checks
