-- uses: all_facts
WITH years AS (
    SELECT year, sum(room_amount) AS room, sum(facility_amount) AS facility, sum(amount) AS total,
           if(year = 2025,
              (SELECT sum(amount) FROM all_facts WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-08-31'),
              lag(sum(amount)) OVER (ORDER BY year)) AS base
    FROM all_facts WHERE day <= DATE '2025-08-31' GROUP BY year
)
SELECT year, room::DOUBLE / 1e6 AS room_millions, facility::DOUBLE / 1e6 AS facility_millions, year = 2025 AS is_ytd,
       100 * (total - base)::DOUBLE / nullif(base, 0) AS growth_pct,
       CASE WHEN growth_pct >= 0 THEN 'positive' WHEN growth_pct < 0 THEN 'negative' END AS growth_sign
FROM years
