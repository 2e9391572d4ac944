SELECT * EXCLUDE (income_band) FROM households
