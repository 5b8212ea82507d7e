WITH merch AS (
  SELECT t.*, p.department, p.brand, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
items AS (SELECT DISTINCT basket_id, product_category AS item FROM merch WHERE product_category IS NOT NULL),
sz AS (SELECT basket_id, count(*) AS n FROM items GROUP BY basket_id),
kept AS (SELECT i.* FROM items i JOIN sz USING (basket_id) WHERE n >= 2),
nn AS (SELECT count(*) AS n FROM sz WHERE n >= 2),
sup AS (SELECT item, count(*) AS k FROM kept GROUP BY item),
freq AS (SELECT item, k FROM sup, nn WHERE k >= 0.05 * nn.n),
pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS baskets
  FROM kept a JOIN kept b ON a.basket_id = b.basket_id AND a.item <> b.item
  WHERE a.item IN (SELECT item FROM freq) AND b.item IN (SELECT item FROM freq)
  GROUP BY ALL
)
SELECT antecedent, consequent, CAST(baskets AS BIGINT) AS baskets, baskets / nn.n::DOUBLE AS support,
       baskets / fa.k::DOUBLE AS confidence, (baskets / fa.k::DOUBLE) / (fb.k / nn.n::DOUBLE) AS lift
FROM pairs JOIN freq fa ON fa.item = antecedent JOIN freq fb ON fb.item = consequent, nn
