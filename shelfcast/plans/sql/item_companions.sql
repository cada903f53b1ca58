WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_warehouse_sk AS warehouse_sk,
           cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk, cs_bill_customer_sk AS customer,
           cs_quantity AS quantity, cs_sales_price * cs_quantity AS amount, cs_net_profit AS profit
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT 'web', ws_order_number, ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_bill_customer_sk,
           ws_quantity, ws_sales_price * ws_quantity, ws_net_profit
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), held AS (
    SELECT DISTINCT channel, order_number, item_sk FROM lines
    WHERE order_number IS NOT NULL AND item_sk IS NOT NULL
), orders AS (
    SELECT item_sk, COUNT(*) AS item_orders FROM held GROUP BY item_sk
), pairs AS (
    SELECT a.item_sk, b.item_sk AS companion_sk, COUNT(*) AS orders_together
    FROM held a JOIN held b USING (channel, order_number)
    WHERE a.item_sk <> b.item_sk
    GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_sk ORDER BY orders_together DESC, companion_sk) AS companion_rank
    FROM pairs
)
SELECT item_sk, companion_rank, companion_sk, orders_together, item_orders, orders_together / item_orders AS share
FROM ranked JOIN orders USING (item_sk)
WHERE companion_rank <= 5
