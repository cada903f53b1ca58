SELECT inv_date_sk, inv_item_sk, COUNT(*) AS "rows", COUNT(DISTINCT inv_warehouse_sk) AS warehouses
FROM inventory GROUP BY inv_date_sk, inv_item_sk
