WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, cs_bill_customer_sk AS bill_customer_sk, cs_order_number AS order_number,
           cs_sales_price * cs_quantity AS amount
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_bill_customer_sk, ws_order_number, ws_sales_price * ws_quantity
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), buyers AS (
    SELECT bill_customer_sk AS customer_sk, MAX(cal_dt) AS last_purchase,
           COUNT(DISTINCT (channel, order_number)) AS orders, SUM(amount) AS exact
    FROM lines JOIN date_dim ON sold_date_sk = d_date_sk
    WHERE bill_customer_sk IS NOT NULL
    GROUP BY ALL
)
SELECT customer_sk, last_purchase, orders, CAST(exact AS DOUBLE) AS amount,
       1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (RANK() OVER (ORDER BY exact) - 1) // COUNT(*) OVER () AS monetary_score
FROM buyers
