-- uses: datasets/strict_verdicts
SELECT record_id, v_rating AS rating, v_revenue_millions AS revenue_millions
FROM strict_verdicts
WHERE (n_rating = '' OR v_rating IS NOT NULL)
    AND (n_revenue_millions = '' OR v_revenue_millions IS NOT NULL)
