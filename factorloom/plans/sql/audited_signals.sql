-- uses: research_sample
SELECT * REPLACE (round(composite_score, 9) AS composite_score) FROM research_sample
