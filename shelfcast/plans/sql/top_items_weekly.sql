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
), per_item AS (
    SELECT w.week_sk, MAX(w.yr_num) AS yr_num, MAX(w.wk_num) AS wk_num, l.item_sk,
           SUM(l.quantity) AS qty, SUM(l.amount) AS amount
    FROM lines l JOIN weeks w ON l.sold_date_sk = w.d_date_sk
    GROUP BY w.week_sk, l.item_sk
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY week_sk ORDER BY amount DESC, item_sk ASC) AS item_rank
    FROM per_item
)
SELECT week_sk, yr_num, wk_num, CAST(item_rank AS BIGINT) AS item_rank, item_sk,
       CAST(qty AS BIGINT) AS qty, CAST(amount AS DOUBLE) AS amount
FROM ranked WHERE item_rank <= 10
