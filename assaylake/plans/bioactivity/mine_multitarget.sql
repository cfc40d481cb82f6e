-- uses: molecule_profiles
SELECT *, row_number() OVER (ORDER BY num_apariciones DESC, id_farmaco) AS rank
FROM molecule_profiles
WHERE num_apariciones >= 2
