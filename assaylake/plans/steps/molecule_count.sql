-- uses: molecule_profiles
SELECT id_farmaco, num_apariciones FROM molecule_profiles
