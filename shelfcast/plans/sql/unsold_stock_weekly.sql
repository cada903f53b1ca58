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
), sold_weeks AS (
    SELECT warehouse_sk, item_sk, week_sk FROM lines JOIN weeks ON sold_date_sk = d_date_sk
    GROUP BY ALL HAVING SUM(quantity) > 0
), days AS (
    SELECT inv_warehouse_sk AS warehouse_sk, inv_item_sk AS item_sk, week_sk, inv_date_sk,
           CAST(SUM(COALESCE(inv_quantity_on_hand, 0)) AS BIGINT) AS q
    FROM inventory JOIN weeks ON inv_date_sk = d_date_sk
    GROUP BY ALL
), held AS (
    SELECT warehouse_sk, item_sk, week_sk, arg_max(q, inv_date_sk) AS qty_on_hand FROM days GROUP BY ALL
), costs AS (
    SELECT i_item_sk AS item_sk, MAX(i_wholesale_cost) AS cost FROM item GROUP BY i_item_sk
)
SELECT h.warehouse_sk, h.item_sk, h.week_sk, h.qty_on_hand, CAST(h.qty_on_hand * c.cost AS DOUBLE) AS stock_value,
       (SELECT MAX(l.sold_date_sk) FROM lines l JOIN date_dim ON l.sold_date_sk = d_date_sk
        WHERE l.warehouse_sk = h.warehouse_sk AND l.item_sk = h.item_sk AND l.quantity > 0
          AND l.sold_date_sk < h.week_sk) AS last_sold_date_sk
FROM held h LEFT JOIN costs c USING (item_sk)
WHERE h.qty_on_hand > 0 AND NOT EXISTS (
    SELECT 1 FROM sold_weeks s
    WHERE s.warehouse_sk = h.warehouse_sk AND s.item_sk = h.item_sk AND s.week_sk = h.week_sk)
