-- uses: calendar_days, all_facts
SELECT full_date, c.* EXCLUDE (full_date),
       count(*) FILTER (revenue_kind = 'room') AS room_facts,
       count(*) FILTER (revenue_kind = 'facility') AS facility_facts,
       coalesce(sum(room_amount), 0)::DECIMAL(18, 2) AS room_revenue,
       coalesce(sum(facility_amount), 0)::DECIMAL(18, 2) AS facility_revenue,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_revenue
FROM calendar_days c LEFT JOIN all_facts ON day = full_date GROUP BY ALL
