WITH days AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk FROM catalog_sales
    UNION ALL SELECT 'web', ws_sold_date_sk FROM web_sales
), counts AS (
    SELECT channel, sold_date_sk, cal_dt, COUNT(*) AS rows,
           ROW_NUMBER() OVER (PARTITION BY channel ORDER BY sold_date_sk DESC) AS place
    FROM days JOIN date_dim ON sold_date_sk = d_date_sk
    GROUP BY channel, sold_date_sk, cal_dt
)
SELECT channel, sold_date_sk, cal_dt, rows FROM counts WHERE place <= CASE channel WHEN 'catalog' THEN 1000 ELSE 100 END
