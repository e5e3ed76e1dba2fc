SELECT label.tag, threshold, count(*) AS n_reviews, count(*) FILTER (is_correct) AS n_correct,
       n_correct / n_reviews AS correct_share
FROM (SELECT DISTINCT * FROM tag_reviews WHERE is_correct IS NOT NULL)
JOIN saved USING (save_id)
JOIN (SELECT unnest([0, 0.25, 0.5, 0.75]::DOUBLE[]) AS threshold) ON label.score >= threshold
GROUP BY label.tag, threshold
