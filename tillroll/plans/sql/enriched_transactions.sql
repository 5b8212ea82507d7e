SELECT t.*, p.* EXCLUDE (product_id), d.* EXCLUDE (household_id)
FROM transaction_lines t JOIN products p USING (product_id) JOIN demographics d USING (household_id)
