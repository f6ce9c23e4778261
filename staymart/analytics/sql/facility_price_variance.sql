-- uses: facility_facts
SELECT hotel_id, year, coalesce(nullif(service_type, ''), 'Unknown') AS facility_type, count(*) AS uses,
       sum(quantity * service_price)::DECIMAL(18, 2) AS list_amount, sum(amount)::DECIMAL(18, 2) AS charged_amount,
       sum(amount - quantity * service_price)::DECIMAL(18, 2) AS variance_amount,
       count(*) FILTER (amount < quantity * service_price) AS below_list,
       count(*) FILTER (amount > quantity * service_price) AS above_list
FROM facility_facts GROUP BY ALL
