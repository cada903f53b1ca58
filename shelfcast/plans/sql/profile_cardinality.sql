SELECT 'item' AS entity, COUNT(DISTINCT i_item_sk) AS distinct_keys FROM item
UNION ALL
SELECT 'customer', COUNT(DISTINCT c_customer_sk) FROM customer_feed
UNION ALL
SELECT 'customer_latest', COUNT(DISTINCT c_customer_sk) FROM customer_feed
WHERE extract_date = (SELECT MAX(extract_date) FROM customer_feed)
