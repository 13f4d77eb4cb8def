SELECT * EXCLUDE (d) FROM calendar_days
