-- uses: redemption
WITH RECURSIVE reach AS (
    SELECT DISTINCT user_identifier, coupon_identifier
    FROM redemption WHERE user_identifier IS NOT NULL AND coupon_identifier IS NOT NULL
), baskets AS (
    SELECT user_identifier, list(coupon_identifier) AS basket FROM reach GROUP BY user_identifier
), picks (chosen, added_users) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL
    SELECT list_append(chosen, coupon_identifier), count(*)
    FROM picks JOIN baskets ON NOT list_has_any(basket, chosen) JOIN reach USING (user_identifier)
    WHERE length(chosen) < 10
    GROUP BY chosen, coupon_identifier
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, coupon_identifier) = 1
)
SELECT length(chosen)::INT AS pick_no, chosen[-1] AS coupon_identifier,
       (SELECT count(*) FROM reach WHERE coupon_identifier = chosen[-1]) AS own_users, added_users,
       sum(added_users) OVER (ORDER BY length(chosen))::BIGINT AS reached_users
FROM picks WHERE length(chosen) > 0
