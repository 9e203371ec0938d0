SELECT clientid, date_trunc('month', csat_triggered_at)::DATE AS month, closer,
       count(*) AS surveys,
       count(csat_submitted_at) AS answers,
       answers / surveys AS response_rate,
       count(*) FILTER (rating = 1) AS score_1,
       count(*) FILTER (rating = 2) AS score_2,
       count(*) FILTER (rating = 3) AS score_3,
       count(*) FILTER (rating = 4) AS score_4,
       count(*) FILTER (rating = 5) AS score_5,
       answers - (score_1 + score_2 + score_3 + score_4 + score_5) AS score_other,
       (score_4 + score_5) / nullif(answers - score_other, 0) AS satisfied_share
FROM {{typed_rooms}}
WHERE csat_triggered_at IS NOT NULL
GROUP BY 1, 2, 3
