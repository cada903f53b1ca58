WITH lines AS (
    SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk,
           cs_quantity AS quantity, cs_sales_price * cs_quantity AS amount, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_sales_price * ws_quantity, ws_net_profit
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), weeks AS (
    SELECT d.d_date_sk, s.d_date_sk AS week_sk, d.wk_num, d.yr_num
    FROM date_dim d JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
), sales AS (
    SELECT l.warehouse_sk, l.item_sk, w.week_sk, MAX(w.wk_num) AS wk_num, MAX(w.yr_num) AS yr_num,
           SUM(l.quantity) AS q, SUM(l.amount) AS a, SUM(l.net_profit) AS p
    FROM lines l JOIN weeks w ON l.sold_date_sk = w.d_date_sk
    GROUP BY l.warehouse_sk, l.item_sk, w.week_sk
    HAVING SUM(l.quantity) > 0
), inv AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, w.week_sk, i.inv_date_sk AS date_sk,
           COALESCE(i.inv_quantity_on_hand, 0) AS q
    FROM inventory i JOIN weeks w ON i.inv_date_sk = w.d_date_sk
), latest AS (
    SELECT warehouse_sk, item_sk, week_sk, MAX(date_sk) AS date_sk FROM inv GROUP BY ALL
), stock AS (
    SELECT i.warehouse_sk, i.item_sk, i.week_sk, SUM(i.q) AS q
    FROM inv i JOIN latest l USING (warehouse_sk, item_sk, week_sk, date_sk)
    GROUP BY ALL
), j AS (
    SELECT s.*, CAST(COALESCE(k.q, 0) AS BIGINT) AS inv
    FROM sales s LEFT JOIN stock k
      ON s.warehouse_sk = k.warehouse_sk AND s.item_sk = k.item_sk AND s.week_sk = k.week_sk
)
SELECT warehouse_sk, item_sk, week_sk AS sold_wk_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
       CAST(q AS BIGINT) AS sum_qty_wk, CAST(a AS DOUBLE) AS sum_amt_wk, CAST(p AS DOUBLE) AS sum_profit_wk,
       CAST(((2 * q * 1000000 + 7) // 14) / 1000000.0 AS DECIMAL(38,6)) AS avg_qty_dy,
       inv AS inv_qty_wk,
       CAST(SIGN(inv) * ((2 * ABS(inv) * 1000000 + q) // (2 * q)) / 1000000.0 AS DECIMAL(38,6)) AS wks_sply,
       q > 7 * inv AS low_stock_flg_wk
FROM j
