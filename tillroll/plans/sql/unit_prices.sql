SELECT household_id, basket_id, product_id, quantity, sales_value,
       CASE WHEN quantity <> 0 THEN (sales_value - (retail_disc + coupon_match_disc)) / quantity END AS loyalty_price,
       CASE WHEN quantity <> 0 THEN (sales_value - coupon_match_disc) / quantity END AS non_loyalty_price
FROM transaction_lines
