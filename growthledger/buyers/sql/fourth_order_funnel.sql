-- uses: order_funnel_ladder
SELECT * EXCLUDE (step) FROM order_funnel_ladder WHERE step = 3 AND within_4d > 0
