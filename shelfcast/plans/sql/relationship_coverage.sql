WITH edges (edge) AS (VALUES
    ('catalog_sales.cs_sold_date_sk'), ('catalog_sales.cs_ship_date_sk'), ('catalog_sales.cs_bill_customer_sk'), ('catalog_sales.cs_ship_customer_sk'),
    ('catalog_sales.cs_bill_cdemo_sk'), ('catalog_sales.cs_bill_hdemo_sk'), ('catalog_sales.cs_bill_addr_sk'), ('catalog_sales.cs_warehouse_sk'),
    ('catalog_sales.cs_item_sk'), ('web_sales.ws_sold_date_sk'), ('web_sales.ws_ship_date_sk'), ('web_sales.ws_bill_customer_sk'),
    ('web_sales.ws_ship_customer_sk'), ('web_sales.ws_bill_cdemo_sk'), ('web_sales.ws_bill_hdemo_sk'), ('web_sales.ws_bill_addr_sk'),
    ('web_sales.ws_warehouse_sk'), ('web_sales.ws_item_sk'), ('inventory.inv_date_sk'), ('inventory.inv_item_sk'),
    ('inventory.inv_warehouse_sk')
), keys (edge, k, known) AS (
    SELECT 'catalog_sales.cs_sold_date_sk', cs_sold_date_sk, cs_sold_date_sk IN (SELECT d_date_sk FROM date_dim) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_ship_date_sk', cs_ship_date_sk, cs_ship_date_sk IN (SELECT d_date_sk FROM date_dim) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_bill_customer_sk', cs_bill_customer_sk, cs_bill_customer_sk IN (SELECT c_customer_sk FROM customer_feed) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_ship_customer_sk', cs_ship_customer_sk, cs_ship_customer_sk IN (SELECT c_customer_sk FROM customer_feed) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_bill_cdemo_sk', cs_bill_cdemo_sk, cs_bill_cdemo_sk IN (SELECT cd_demo_sk FROM customer_demographics) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_bill_hdemo_sk', cs_bill_hdemo_sk, cs_bill_hdemo_sk IN (SELECT hd_demo_sk FROM household_demographics) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_bill_addr_sk', cs_bill_addr_sk, cs_bill_addr_sk IN (SELECT ca_address_sk FROM customer_address) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_warehouse_sk', cs_warehouse_sk, cs_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse) FROM catalog_sales
    UNION ALL SELECT 'catalog_sales.cs_item_sk', cs_item_sk, cs_item_sk IN (SELECT i_item_sk FROM item) FROM catalog_sales
    UNION ALL SELECT 'web_sales.ws_sold_date_sk', ws_sold_date_sk, ws_sold_date_sk IN (SELECT d_date_sk FROM date_dim) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_ship_date_sk', ws_ship_date_sk, ws_ship_date_sk IN (SELECT d_date_sk FROM date_dim) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_bill_customer_sk', ws_bill_customer_sk, ws_bill_customer_sk IN (SELECT c_customer_sk FROM customer_feed) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_ship_customer_sk', ws_ship_customer_sk, ws_ship_customer_sk IN (SELECT c_customer_sk FROM customer_feed) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_bill_cdemo_sk', ws_bill_cdemo_sk, ws_bill_cdemo_sk IN (SELECT cd_demo_sk FROM customer_demographics) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_bill_hdemo_sk', ws_bill_hdemo_sk, ws_bill_hdemo_sk IN (SELECT hd_demo_sk FROM household_demographics) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_bill_addr_sk', ws_bill_addr_sk, ws_bill_addr_sk IN (SELECT ca_address_sk FROM customer_address) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_warehouse_sk', ws_warehouse_sk, ws_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse) FROM web_sales
    UNION ALL SELECT 'web_sales.ws_item_sk', ws_item_sk, ws_item_sk IN (SELECT i_item_sk FROM item) FROM web_sales
    UNION ALL SELECT 'inventory.inv_date_sk', inv_date_sk, inv_date_sk IN (SELECT d_date_sk FROM date_dim) FROM inventory
    UNION ALL SELECT 'inventory.inv_item_sk', inv_item_sk, inv_item_sk IN (SELECT i_item_sk FROM item) FROM inventory
    UNION ALL SELECT 'inventory.inv_warehouse_sk', inv_warehouse_sk, inv_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse) FROM inventory
)
SELECT edge, COUNT(keys.edge) AS fact_rows, COUNT(keys.edge) - COUNT(k) AS null_keys, COUNT(*) FILTER (k IS NOT NULL AND known) AS matched,
       COUNT(*) FILTER (k IS NOT NULL AND NOT known) AS orphaned, COUNT(DISTINCT k) FILTER (NOT known) AS distinct_orphans
FROM edges LEFT JOIN keys USING (edge)
GROUP BY edge
