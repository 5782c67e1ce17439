-- uses: spend_by_label
SELECT * FROM spend_by_label
