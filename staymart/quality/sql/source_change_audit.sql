-- The current tables count as a snapshot taken at the end of time.
WITH states AS (
    SELECT 'guest' AS table_name, guest_id AS id, snapshot_date,
           [first_name, last_name, email, phone, city, region, state, country, postal_code] AS texts
    FROM (FROM guest_snapshot UNION ALL SELECT *, DATE '9999-12-31' FROM guest)
    UNION ALL
    SELECT 'hotel', hotel_id, snapshot_date, [email, phone, rating::VARCHAR, city, region, state, country, postal_code]
    FROM (FROM hotel_snapshot UNION ALL SELECT *, DATE '9999-12-31' FROM hotel)
    UNION ALL
    SELECT 'room', room_id, snapshot_date, [room_type, bed_count::VARCHAR, price::VARCHAR, hotel_id::VARCHAR]
    FROM (FROM room_snapshot UNION ALL SELECT *, DATE '9999-12-31' FROM room)
    UNION ALL
    SELECT 'service', service_id, snapshot_date,
           [description, service_name, service_price::VARCHAR, service_type, hotel_id::VARCHAR]
    FROM (FROM service_snapshot UNION ALL SELECT *, DATE '9999-12-31' FROM service)
), steps AS (
    SELECT table_name, snapshot_date AS from_date,
           lead(snapshot_date) OVER (PARTITION BY table_name ORDER BY snapshot_date) AS to_date
    FROM (SELECT DISTINCT table_name, snapshot_date FROM states WHERE snapshot_date < DATE '9999-12-31')
), ids AS (
    SELECT table_name, from_date, to_date, id, bool_or(snapshot_date = from_date) AS was_there,
           bool_or(snapshot_date > from_date) AS is_there,
           count(DISTINCT [coalesce(text, '') FOR text IN texts]) AS contents
    FROM steps JOIN states USING (table_name)
    WHERE snapshot_date IN (from_date, coalesce(to_date, DATE '9999-12-31'))
    GROUP BY ALL
)
SELECT table_name, from_date, to_date, count(*) FILTER (NOT was_there) AS added,
       count(*) FILTER (NOT is_there) AS removed, count(*) FILTER (contents = 2) AS changed,
       count(*) FILTER (was_there AND is_there AND contents = 1) AS unchanged
FROM ids GROUP BY ALL
