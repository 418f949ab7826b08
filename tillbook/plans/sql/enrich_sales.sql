SELECT * EXCLUDE (month) FROM costed
