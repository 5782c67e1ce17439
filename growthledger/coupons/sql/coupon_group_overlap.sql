-- uses: redemption, definition
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY grp) AS users
    FROM (SELECT DISTINCT user_identifier, coupon_group_identifier AS grp
          FROM redemption JOIN definition USING (coupon_identifier)
          WHERE user_identifier IS NOT NULL AND coupon_group_identifier IS NOT NULL)
)
SELECT a.grp AS group_a, b.grp AS group_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_identifier) FROM audience) / (a.users * b.users) AS lift
FROM audience a JOIN audience b ON a.user_identifier = b.user_identifier AND a.grp < b.grp
GROUP BY a.grp, b.grp, a.users, b.users
