-- uses: mine_multitarget
SELECT * EXCLUDE (rank) FROM mine_multitarget WHERE rank <= 10
