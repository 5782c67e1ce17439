-- uses: labelled_spend_detail
SELECT * FROM labelled_spend_detail WHERE label <> 'outlier'
