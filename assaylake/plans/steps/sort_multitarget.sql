-- uses: mine_multitarget
SELECT id_farmaco, num_apariciones, rank FROM mine_multitarget
