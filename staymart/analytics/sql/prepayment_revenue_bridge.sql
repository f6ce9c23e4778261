-- uses: room_facts
SELECT year, coalesce(nullif(payment_method, ''), 'Unknown') AS payment_method, count(DISTINCT booking_id) AS bookings,
       sum(amount)::DECIMAL(18, 2) AS room_revenue,
       sum(if(lead_days > 0, amount, 0))::DECIMAL(18, 2) AS prepaid_revenue,
       sum(if(lead_days > 0, 0, amount))::DECIMAL(18, 2) AS other_revenue,
       median(lead_days::DOUBLE) FILTER (lead_days > 0) AS median_lead_days
FROM room_facts GROUP BY 1, 2
