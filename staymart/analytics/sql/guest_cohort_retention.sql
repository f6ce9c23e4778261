-- uses: room_facts
WITH stays AS (
    SELECT *, min(year) OVER (PARTITION BY guest_id) AS cohort_year, year - cohort_year AS years_since FROM room_facts
), cohorts AS (
    SELECT cohort_year, unnest(range(2026 - cohort_year))::INT AS years_since, count(DISTINCT guest_id) AS cohort_size
    FROM stays GROUP BY cohort_year
)
SELECT cohort_year, years_since, cohort_size, count(DISTINCT guest_id) AS active_guests,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS room_revenue, 100 * active_guests / cohort_size AS retention_pct
FROM cohorts LEFT JOIN stays USING (cohort_year, years_since)
GROUP BY 1, 2, 3
