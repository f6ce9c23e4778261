-- uses: all_facts
SELECT *, rank() OVER (w ORDER BY spend DESC)::INT AS spend_rank,
       100 * spend::DOUBLE / nullif(sum(spend) OVER w, 0) AS share_pct
FROM (SELECT hotel_id, year, guest_id, sum(amount)::DECIMAL(18, 2) AS spend FROM all_facts GROUP BY ALL)
WINDOW w AS (PARTITION BY hotel_id, year)
QUALIFY spend_rank <= 3
