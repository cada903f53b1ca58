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
), weeks AS (
    SELECT d.d_date_sk, s.d_date_sk AS week_sk
    FROM date_dim d JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
), latest AS (
    SELECT MAX(week_sk) AS w FROM (
        SELECT week_sk FROM lines JOIN weeks ON sold_date_sk = d_date_sk
        GROUP BY warehouse_sk, item_sk, week_sk HAVING SUM(quantity) > 0)
    WHERE week_sk + 6 <= (SELECT MAX(sold_date_sk) FROM lines JOIN date_dim ON sold_date_sk = d_date_sk)
), sold AS (
    SELECT warehouse_sk, item_sk, week_sk, SUM(quantity) AS q
    FROM lines JOIN weeks ON sold_date_sk = d_date_sk
    WHERE warehouse_sk IS NOT NULL AND item_sk IS NOT NULL
    GROUP BY ALL HAVING SUM(quantity) > 0
), recent AS (
    SELECT warehouse_sk, item_sk, CAST(SUM(q) AS BIGINT) AS sold_qty
    FROM sold, latest WHERE week_sk BETWEEN w - 21 AND w
    GROUP BY ALL
), days AS (
    SELECT inv_warehouse_sk AS warehouse_sk, inv_item_sk AS item_sk, inv_date_sk, SUM(inv_quantity_on_hand) AS q
    FROM inventory, latest WHERE inv_date_sk <= w + 6
    GROUP BY ALL
), counted AS (
    SELECT warehouse_sk, item_sk, MAX(inv_date_sk) AS inv_date_sk FROM days GROUP BY ALL
), plan AS (
    SELECT r.warehouse_sk, r.item_sk, sold_qty, CAST(COALESCE(q, 0) AS BIGINT) AS stock_qty,
           inv_date_sk AS count_date_sk
    FROM recent r LEFT JOIN (counted JOIN days USING (warehouse_sk, item_sk, inv_date_sk))
      USING (warehouse_sk, item_sk)
)
SELECT *, sold_qty - stock_qty AS order_qty FROM plan WHERE sold_qty > stock_qty
