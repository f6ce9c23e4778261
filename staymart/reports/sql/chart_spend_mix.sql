-- uses: peer_ranking
WITH bars AS (
    SELECT *, rank() OVER (ORDER BY spend_per_night) AS sort_rank FROM peer_ranking WHERE year = 2024
), segments AS (
    SELECT *, unnest([1, 2, 3, 4]) AS place, unnest(['Dining', 'Business', 'Recreation', 'Wellness']) AS category,
           unnest([dining, business, recreation, wellness]) AS amount
    FROM bars
)
SELECT hotel_id, category, concat(city, ' (', rating, ' Star: ', peer_rank, ' of ', peer_count, ')') AS label, amount,
       100 * amount::DOUBLE / nullif(spend, 0) AS share_pct,
       100 * (sum(amount) OVER (PARTITION BY hotel_id ORDER BY place) - amount)::DOUBLE / nullif(spend, 0) AS left_pct,
       spend_per_night, sort_rank
FROM segments
