WITH lines AS (
    SELECT 'catalog' AS channel, cs_item_sk AS item_sk,
           cs_sales_price * cs_quantity AS amount
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT 'web', ws_item_sk, ws_sales_price * ws_quantity
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
), items AS (
    SELECT item_sk, SUM(amount) AS exact FROM lines GROUP BY ALL HAVING SUM(amount) > 0
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY exact DESC, item_sk) AS item_rank,
           SUM(exact) OVER (ORDER BY exact DESC, item_sk ROWS UNBOUNDED PRECEDING) AS upto,
           SUM(exact) OVER () AS total
    FROM items
)
SELECT item_sk, item_rank, CAST(exact AS DOUBLE) AS amount, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (upto - exact) * 5 < total * 4 THEN 'A' WHEN (upto - exact) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
