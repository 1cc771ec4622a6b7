SELECT * FROM all_ratings
