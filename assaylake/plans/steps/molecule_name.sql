-- uses: molecule_profiles
SELECT id_farmaco, nombre FROM molecule_profiles
