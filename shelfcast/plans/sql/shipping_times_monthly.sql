WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, cs_ship_date_sk AS ship_date_sk, cs_warehouse_sk AS warehouse_sk,
           cs_sales_price * cs_quantity AS amount
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_ship_date_sk, ws_warehouse_sk, ws_sales_price * ws_quantity
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), took AS (
    SELECT warehouse_sk, CAST(DATE_TRUNC('month', cal_dt) AS DATE) AS month, ship_date_sk - sold_date_sk AS days
    FROM lines JOIN date_dim ON sold_date_sk = d_date_sk
)
SELECT warehouse_sk, month, COUNT(*) AS lines, COUNT(*) - COUNT(days) AS no_ship_date,
       QUANTILE_DISC(days, 0.5) AS median_days, QUANTILE_DISC(days, 0.9) AS p90_days, MAX(days) AS max_days
FROM took
GROUP BY warehouse_sk, month
