-- uses: signup, purchase
WITH RECURSIVE member_weeks AS (
    SELECT user_identifier,
           unnest(generate_series(date_trunc('week', signup_day), DATE '2024-07-08', INTERVAL 7 DAY))::DATE AS week
    FROM signup
), states AS (
    SELECT m.user_identifier, week,
           CASE WHEN order_week IS NULL THEN 'prospect' WHEN order_week = week THEN 'active'
                WHEN week - order_week <= 14 THEN 'cooling' ELSE 'lapsed' END AS buyer_state,
           lead(buyer_state) OVER (PARTITION BY m.user_identifier ORDER BY week) AS next_state
    FROM member_weeks m
    ASOF LEFT JOIN (SELECT user_identifier, date_trunc('week', order_day)::DATE AS order_week FROM purchase) o
        ON o.user_identifier = m.user_identifier AND week >= order_week
), names AS (
    SELECT unnest(['prospect', 'active', 'cooling', 'lapsed']) AS buyer_state
), chances AS (
    SELECT buyer_state, coalesce(next_state, buyer_state) AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY buyer_state) AS chance
    FROM names LEFT JOIN (FROM states WHERE next_state IS NOT NULL) USING (buyer_state)
    GROUP BY buyer_state, next_state
), projection AS (
    SELECT 0 AS weeks_ahead, buyer_state, count(week)::DOUBLE AS expected_users
    FROM names LEFT JOIN (FROM states WHERE next_state IS NULL) USING (buyer_state) GROUP BY buyer_state
    UNION ALL
    SELECT weeks_ahead + 1, names.buyer_state, sum(if(target = names.buyer_state, expected_users * chance, 0))
    FROM projection JOIN chances USING (buyer_state) CROSS JOIN names
    WHERE weeks_ahead < 12 GROUP BY weeks_ahead, names.buyer_state
)
SELECT * FROM projection
