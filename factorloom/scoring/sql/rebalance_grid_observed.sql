-- uses: member_windows=observed_member_windows rebalance_grid
SELECT * FROM rebalance_grid
