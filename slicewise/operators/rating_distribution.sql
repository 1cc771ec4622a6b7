SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM all_ratings) AS share
FROM all_ratings GROUP BY rating
