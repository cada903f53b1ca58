SELECT DISTINCT i_item_sk, i_product_name FROM item
