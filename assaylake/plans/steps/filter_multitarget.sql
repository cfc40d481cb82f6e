-- uses: molecule_profiles
SELECT * FROM molecule_profiles WHERE num_apariciones >= 2
