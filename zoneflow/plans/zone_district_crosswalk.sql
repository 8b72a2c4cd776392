-- Best district per cleaned zone name (ties to the first name), score 80 or more.
WITH s AS ({{zone_district_name_scores}}),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY score DESC, district) AS rn FROM s)
SELECT zone, district, score AS match_score FROM r WHERE rn = 1 AND score >= 80
