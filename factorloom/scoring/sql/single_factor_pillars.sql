-- uses: score_build
SELECT rebalance_date, ticker, sector, growth_score, momentum_score, quality_score FROM score_build
