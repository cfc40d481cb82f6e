-- uses: molecule_profiles
SELECT id_farmaco, lista_dianas FROM molecule_profiles
