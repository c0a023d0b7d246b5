-- uses: member_windows=observed_member_windows score_build
SELECT * FROM score_build
