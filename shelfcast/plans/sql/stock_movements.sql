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
), counts AS (
    SELECT inv_warehouse_sk AS warehouse_sk, inv_item_sk AS item_sk, inv_date_sk AS to_date_sk,
           CAST(SUM(inv_quantity_on_hand) AS BIGINT) AS closing_qty
    FROM inventory WHERE inv_quantity_on_hand IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, LAG(to_date_sk) OVER p AS from_date_sk, LAG(closing_qty) OVER p AS opening_qty
    FROM counts WINDOW p AS (PARTITION BY warehouse_sk, item_sk ORDER BY to_date_sk)
), sold AS (
    SELECT s.warehouse_sk, s.item_sk, s.from_date_sk, s.to_date_sk, opening_qty, closing_qty,
           CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS sold_qty
    FROM steps s LEFT JOIN lines l ON l.warehouse_sk = s.warehouse_sk AND l.item_sk = s.item_sk
        AND l.sold_date_sk > s.from_date_sk AND l.sold_date_sk <= s.to_date_sk
    WHERE s.from_date_sk IS NOT NULL
    GROUP BY ALL
)
SELECT *, closing_qty - opening_qty + sold_qty AS net_receipts FROM sold
