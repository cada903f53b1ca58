WITH lines AS (
    SELECT 'catalog' AS channel, cs_bill_customer_sk AS customer_sk, cs_sold_date_sk AS sold_date_sk,
           cs_item_sk AS item_sk, cs_quantity AS quantity, cs_sales_price * cs_quantity AS amount
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT 'web', ws_bill_customer_sk, ws_sold_date_sk, ws_item_sk, ws_quantity, ws_sales_price * ws_quantity
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), weeks AS (
    SELECT d.d_date_sk, s.d_date_sk AS week_sk, d.wk_num, d.yr_num
    FROM date_dim d JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
), buyers AS (
    SELECT w.week_sk, MAX(w.yr_num) AS yr_num, MAX(w.wk_num) AS wk_num, l.customer_sk,
           BOOL_OR(l.channel = 'catalog') AS cat, BOOL_OR(l.channel = 'web') AS web
    FROM lines l JOIN weeks w ON l.sold_date_sk = w.d_date_sk
    WHERE l.customer_sk IS NOT NULL
    GROUP BY w.week_sk, l.customer_sk
)
SELECT week_sk, MAX(yr_num) AS yr_num, MAX(wk_num) AS wk_num,
       CAST(COUNT(*) FILTER (WHERE cat AND NOT web) AS BIGINT) AS catalog_only,
       CAST(COUNT(*) FILTER (WHERE web AND NOT cat) AS BIGINT) AS web_only,
       CAST(COUNT(*) FILTER (WHERE cat AND web) AS BIGINT) AS both
FROM buyers GROUP BY week_sk
