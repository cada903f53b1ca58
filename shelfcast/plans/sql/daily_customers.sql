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
), cat AS (
    SELECT DISTINCT customer_sk, sold_date_sk FROM lines WHERE channel = 'catalog'
), web AS (
    SELECT DISTINCT customer_sk, sold_date_sk FROM lines WHERE channel = 'web'
), j AS (
    SELECT COALESCE(c.customer_sk, w.customer_sk) AS customer_sk,
           COALESCE(c.sold_date_sk, w.sold_date_sk) AS d,
           CASE WHEN c.sold_date_sk IS NOT NULL THEN TRUE END AS catalog_purchase,
           CASE WHEN w.sold_date_sk IS NOT NULL THEN TRUE END AS web_purchase
    FROM cat c FULL OUTER JOIN web w ON c.customer_sk = w.customer_sk AND c.sold_date_sk = w.sold_date_sk
)
SELECT j.customer_sk, j.d AS purchase_date_sk, dd.wk_num AS purchase_wk_num, dd.yr_num AS purchase_yr_num,
       j.catalog_purchase, j.web_purchase
FROM j LEFT JOIN date_dim dd ON j.d = dd.d_date_sk
