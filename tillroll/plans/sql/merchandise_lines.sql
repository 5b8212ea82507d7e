SELECT t.household_id, t.store_id, t.basket_id, t.product_id, t.quantity, t.sales_value, t.retail_disc, t.coupon_disc,
       t.coupon_match_disc, t.week, t.transaction_timestamp, p.department, p.brand, p.product_category
FROM transaction_lines t LEFT JOIN products p USING (product_id)
WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
