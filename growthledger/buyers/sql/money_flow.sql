-- Every purchase, redemption and campaign point spend as one dated row.
-- uses: purchase, redemption, campaign_spend
SELECT user_identifier, order_day AS day, amount AS sold FROM purchase
UNION ALL BY NAME SELECT user_identifier, used_day AS day, benefit FROM redemption
UNION ALL BY NAME SELECT user_identifier, used_day AS day, used_point FROM campaign_spend
