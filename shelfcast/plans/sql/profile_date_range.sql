WITH keys AS (
    SELECT 'catalog_sales' AS source, cs_sold_date_sk AS k FROM catalog_sales
    UNION ALL SELECT 'web_sales', ws_sold_date_sk FROM web_sales
    UNION ALL SELECT 'inventory', inv_date_sk FROM inventory
)
SELECT source, MIN(cal_dt) AS first_date, MAX(cal_dt) AS last_date,
       COUNT(*) FILTER (k IS NOT NULL AND d_date_sk IS NULL) AS unknown_keys, COUNT(*) AS rows
FROM keys LEFT JOIN date_dim ON k = d_date_sk
GROUP BY source
