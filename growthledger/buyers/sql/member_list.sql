SELECT identifier AS user_identifier, created_date AS signup_at, (created_date + INTERVAL 9 HOUR)::DATE AS signup_day
FROM app_user WHERE level = 1
