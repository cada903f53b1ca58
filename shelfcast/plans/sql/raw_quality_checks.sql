WITH lines AS (
    SELECT cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk, cs_sold_date_sk AS sold_date_sk,
           cs_quantity AS quantity, cs_sales_price AS price
    FROM catalog_sales
    UNION ALL SELECT ws_item_sk, ws_warehouse_sk, ws_sold_date_sk, ws_quantity, ws_sales_price FROM web_sales
), found ("check", violations) AS (
    SELECT 'sales_item_known', COUNT(*) FROM lines WHERE NOT COALESCE(item_sk IN (SELECT i_item_sk FROM item), FALSE)
    UNION ALL SELECT 'sales_warehouse_known', COUNT(*) FROM lines
              WHERE warehouse_sk IS NOT NULL AND warehouse_sk NOT IN (SELECT w_warehouse_sk FROM warehouse)
    UNION ALL SELECT 'sales_date_known', COUNT(*) FROM lines
              WHERE sold_date_sk IS NOT NULL AND sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim)
    UNION ALL SELECT 'sales_required_present', COUNT(*) FROM lines
              WHERE sold_date_sk IS NULL OR quantity IS NULL OR price IS NULL
    UNION ALL SELECT 'sales_quantity_positive', COUNT(*) FROM lines WHERE quantity <= 0
    UNION ALL SELECT 'sales_exact_repeats',
                     (SELECT COUNT(*) FROM catalog_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM catalog_sales))
                     + (SELECT COUNT(*) FROM web_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_sales))
    UNION ALL SELECT 'inventory_key_unique', COUNT(*) FROM (
                  SELECT 1 FROM inventory GROUP BY inv_date_sk, inv_item_sk, inv_warehouse_sk HAVING COUNT(*) > 1)
    UNION ALL SELECT 'inventory_quantity_nonnegative', COUNT(*) FROM inventory WHERE inv_quantity_on_hand < 0
    UNION ALL SELECT 'customer_extract_key_unique', COUNT(*) FROM (
                  SELECT 1 FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY extract_date, c_customer_sk HAVING COUNT(*) > 1)
)
SELECT "check", violations, violations = 0 AS passed FROM found
