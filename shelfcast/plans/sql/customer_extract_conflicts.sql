SELECT extract_date, c_customer_sk, SUM(n)::BIGINT AS rows, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS n FROM customer_feed GROUP BY ALL)
GROUP BY extract_date, c_customer_sk
HAVING COUNT(*) > 1
