-- uses: molecule_profiles
SELECT id_farmaco, potencia_media FROM molecule_profiles
