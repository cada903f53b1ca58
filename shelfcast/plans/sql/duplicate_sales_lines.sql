SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk,
       cs_sold_date_sk AS sold_date_sk, cs_loaded_at AS loaded_at, COUNT(*) AS copies
FROM catalog_sales
GROUP BY cs_order_number, cs_sold_date_sk, cs_ship_date_sk, cs_bill_customer_sk, cs_ship_customer_sk, cs_bill_cdemo_sk, cs_bill_hdemo_sk, cs_bill_addr_sk, cs_warehouse_sk, cs_item_sk, cs_quantity, cs_sales_price, cs_net_profit, cs_loaded_at
HAVING COUNT(*) > 1
UNION ALL
SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk, ws_loaded_at, COUNT(*)
FROM web_sales
GROUP BY ws_order_number, ws_sold_date_sk, ws_ship_date_sk, ws_bill_customer_sk, ws_ship_customer_sk, ws_bill_cdemo_sk, ws_bill_hdemo_sk, ws_bill_addr_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_sales_price, ws_net_profit, ws_loaded_at
HAVING COUNT(*) > 1
