SELECT inv_date_sk, cal_dt, day_of_wk_num, wk_num, yr_num, COUNT(DISTINCT inv_warehouse_sk) AS warehouses
FROM inventory LEFT JOIN date_dim ON inv_date_sk = d_date_sk
WHERE inv_item_sk = (SELECT MIN(i_item_sk) FROM item)
GROUP BY ALL
