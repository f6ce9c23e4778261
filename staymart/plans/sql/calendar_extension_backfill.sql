WITH years AS (
    SELECT unnest(generate_series(least(min(y), 2010), greatest(max(y), 2025)))::INT AS year
    FROM (SELECT year(checkin_date) AS y FROM booking_detail UNION SELECT year(usage_date) FROM guest_service)
), rooms AS (
    SELECT year(checkin_date) AS year, count(*) AS facts, sum(duration_days * price) AS amount
    FROM (SELECT DISTINCT * FROM booking_detail)
    JOIN booking USING (booking_id) JOIN guest USING (guest_id) JOIN room USING (room_id) JOIN hotel USING (hotel_id)
    GROUP BY ALL
), uses AS (
    SELECT year(day) AS year, count(*) AS facts, sum(amount) AS amount
    FROM (SELECT guest_id, service_id, usage_date::DATE AS day, arg_min(total_amount, usage_date) AS amount
          FROM guest_service GROUP BY ALL)
    JOIN guest USING (guest_id) JOIN service USING (service_id) JOIN hotel USING (hotel_id)
    GROUP BY ALL
)
SELECT y.year, dayofyear(make_date(y.year, 12, 31))::INT AS days_added,
       coalesce(r.facts, 0) AS room_facts, coalesce(r.amount, 0)::DECIMAL(18, 2) AS room_amount,
       coalesce(u.facts, 0) AS facility_facts, coalesce(u.amount, 0)::DECIMAL(18, 2) AS facility_amount
FROM years y LEFT JOIN rooms r USING (year) LEFT JOIN uses u USING (year)
WHERE y.year NOT BETWEEN 2010 AND 2025
