SELECT s.*, c.* EXCLUDE (d) FROM sales_train s LEFT JOIN calendar_days c ON s.day = c.d
