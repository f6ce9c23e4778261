SELECT booking_id, total_price, count(room_id) AS line_count, count(room_id) - count(price) AS unpriced_lines,
       coalesce(sum(duration_days * price), 0)::DECIMAL(18, 2) AS computed_amount,
       (total_price - computed_amount)::DECIMAL(18, 2) AS difference,
       CASE WHEN total_price IS NULL THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN unpriced_lines > 0 THEN 'unpriced' WHEN difference <> 0 THEN 'mismatch' ELSE 'match' END AS status
FROM (SELECT booking_id, total_price, room_id, duration_days, price
      FROM (SELECT DISTINCT * FROM booking_detail) LEFT JOIN room USING (room_id) FULL JOIN booking USING (booking_id))
GROUP BY booking_id, total_price
