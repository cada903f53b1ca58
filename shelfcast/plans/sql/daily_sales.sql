WITH lines AS (
    SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk,
           cs_quantity AS quantity, cs_sales_price * cs_quantity AS amount, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_sales_price * ws_quantity, ws_net_profit
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), daily AS (
    SELECT warehouse_sk, item_sk, sold_date_sk, SUM(quantity) AS q, SUM(amount) AS a, SUM(net_profit) AS p
    FROM lines GROUP BY warehouse_sk, item_sk, sold_date_sk
)
SELECT d.warehouse_sk, d.item_sk, d.sold_date_sk, c.wk_num AS sold_wk_num, c.yr_num AS sold_yr_num,
       CAST(d.q AS BIGINT) AS daily_qty, CAST(d.a AS DOUBLE) AS daily_sales_amt,
       CAST(d.p AS DOUBLE) AS daily_net_profit
FROM daily d LEFT JOIN date_dim c ON d.sold_date_sk = c.d_date_sk
