-- uses: purchase
SELECT * FROM purchase
