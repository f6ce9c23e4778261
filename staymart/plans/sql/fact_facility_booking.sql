-- Without the surrogate keys, whose assignment is open.
-- uses: facility_facts
SELECT guest_id, service_id, date_key, hotel_id, quantity, service_price AS unit_price, amount FROM facility_facts
