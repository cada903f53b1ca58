WITH lines AS (
    SELECT 'catalog' AS channel, CAST(cs_loaded_at AS DATE) AS load_date,
           cs_sold_date_sk IS NULL OR cs_quantity IS NULL OR cs_sales_price IS NULL AS incomplete
    FROM catalog_sales
    UNION ALL
    SELECT 'web', CAST(ws_loaded_at AS DATE), ws_sold_date_sk IS NULL OR ws_quantity IS NULL OR ws_sales_price IS NULL
    FROM web_sales
), landed AS (
    SELECT channel, load_date, COUNT(*) AS n, COUNT(*) FILTER (incomplete) AS bad FROM lines GROUP BY ALL
), every AS (
    SELECT channel, CAST(UNNEST(GENERATE_SERIES(MIN(load_date), MAX(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date
    FROM landed GROUP BY channel
), filled AS (
    SELECT channel, load_date, COALESCE(n, 0) AS lines, COALESCE(bad, 0) AS incomplete_lines
    FROM every LEFT JOIN landed USING (channel, load_date)
), usual AS (
    SELECT *, AVG(lines) OVER (PARTITION BY channel ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_lines
    FROM filled
)
SELECT *, CASE WHEN usual_lines <> 0 THEN lines / usual_lines END AS ratio FROM usual
