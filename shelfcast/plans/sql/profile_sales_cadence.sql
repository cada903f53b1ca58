WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, cs_item_sk AS item_sk FROM catalog_sales
    UNION ALL SELECT 'web', ws_sold_date_sk, ws_item_sk FROM web_sales
)
SELECT channel, sold_date_sk, cal_dt, wk_num, yr_num, COUNT(*) AS lines
FROM lines JOIN date_dim ON sold_date_sk = d_date_sk
WHERE item_sk = (SELECT MIN(i_item_sk) FROM item)
GROUP BY ALL
