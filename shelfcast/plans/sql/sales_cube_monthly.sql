WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, cs_bill_customer_sk AS bill_customer_sk, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk, cs_quantity AS quantity, cs_net_profit AS net_profit,
           cs_sales_price * cs_quantity AS amount
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_bill_customer_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_net_profit, ws_sales_price * ws_quantity
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), dated AS (
    SELECT lines.*, CAST(DATE_TRUNC('month', cal_dt) AS DATE) AS month, i_category AS category
    FROM lines JOIN date_dim ON sold_date_sk = d_date_sk LEFT JOIN item ON item_sk = i_item_sk
)
SELECT month, channel, warehouse_sk, category, GROUPING(channel) = 1 AS all_channels,
       GROUPING(warehouse_sk) = 1 AS all_warehouses, GROUPING(category) = 1 AS all_categories,
       COUNT(*) AS lines, COUNT(DISTINCT bill_customer_sk) AS customers, CAST(SUM(quantity) AS BIGINT) AS qty,
       CAST(SUM(amount) AS DOUBLE) AS amount, CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM dated
GROUP BY month, CUBE (channel, warehouse_sk, category)
