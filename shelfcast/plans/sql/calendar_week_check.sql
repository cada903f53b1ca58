SELECT yr_num, wk_num, COUNT(*) AS days, COUNT(*) FILTER (WHERE day_of_wk_num = 0) AS sundays,
       MIN(cal_dt) AS first_date, MAX(cal_dt) AS last_date
FROM date_dim
GROUP BY yr_num, wk_num
HAVING COUNT(*) <> 7 OR COUNT(*) FILTER (WHERE day_of_wk_num = 0) <> 1
    OR (MAX(cal_dt) - MIN(cal_dt) + 1) <> COUNT(*) OR COUNT(DISTINCT cal_dt) <> COUNT(*)
