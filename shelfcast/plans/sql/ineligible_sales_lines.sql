WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS d, cs_quantity AS q, cs_sales_price AS p,
           cs_warehouse_sk AS w, cs_bill_customer_sk AS c FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_quantity, ws_sales_price, ws_warehouse_sk, ws_bill_customer_sk FROM web_sales
), judged AS (
    SELECT l.channel, l.q,
           CASE WHEN l.d IS NULL THEN 'sold_date_null' WHEN l.q IS NULL THEN 'quantity_null'
                WHEN l.p IS NULL THEN 'price_null' WHEN dd.d_date_sk IS NULL THEN 'date_unknown'
                WHEN l.w IS NULL THEN 'warehouse_null' WHEN l.c IS NULL THEN 'customer_null' END AS reason
    FROM lines l LEFT JOIN date_dim dd ON l.d = dd.d_date_sk
)
SELECT channel, reason, COUNT(*) AS lines, CAST(SUM(q) AS BIGINT) AS qty
FROM judged WHERE reason IS NOT NULL GROUP BY channel, reason
