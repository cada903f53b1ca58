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
), bought AS (
    SELECT DISTINCT customer, CAST(date_trunc('month', cal_dt) AS DATE) AS m
    FROM lines JOIN date_dim ON sold_date_sk = d_date_sk
    WHERE customer IS NOT NULL
), cohorts AS (
    SELECT customer, MIN(m) AS c FROM bought GROUP BY customer
), sizes AS (
    SELECT c, COUNT(*) AS n FROM cohorts GROUP BY c
)
SELECT c AS cohort_month, date_diff('month', c, m) AS months_since, n AS cohort_size,
       COUNT(*) AS customers, COUNT(*) / n AS retention
FROM bought JOIN cohorts USING (customer) JOIN sizes USING (c)
GROUP BY c, m, n
