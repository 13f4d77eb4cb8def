SELECT store_id, item_id, wm_yr_wk AS week_key, sell_price AS price FROM sell_prices
