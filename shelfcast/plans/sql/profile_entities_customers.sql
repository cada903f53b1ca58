SELECT DISTINCT c_customer_sk, c_first_name, c_last_name FROM customer_feed
