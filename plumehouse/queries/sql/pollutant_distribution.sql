-- uses: refine_history
SELECT
    parameter, count(*) AS readings, count(*) / (SELECT count(*) FROM refine_history) AS share,
    (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS size_rank
FROM refine_history
GROUP BY parameter
