-- uses: label_potencies
WITH RECURSIVE hits AS (
    SELECT id_farmaco, diana_objetivo, count(DISTINCT id_farmaco) OVER () AS n,
           count(*) OVER (PARTITION BY diana_objetivo) / n AS single_support
    FROM label_potencies
    WHERE pchembl >= 5
), subsets AS (
    SELECT id_farmaco, n, [diana_objetivo] AS labels, single_support AS expected FROM hits
    UNION ALL
    SELECT s.id_farmaco, s.n, list_append(labels, diana_objetivo), expected * single_support
    FROM subsets s JOIN hits h ON h.id_farmaco = s.id_farmaco AND diana_objetivo > labels[-1]
    WHERE len(labels) < 4
)
SELECT array_to_string(labels, '|') AS target_set, len(labels)::INTEGER AS set_size, count(*) AS molecules,
       molecules / n AS support, support / min(expected) AS lift
FROM subsets
WHERE len(labels) >= 2
GROUP BY labels, n
HAVING molecules >= 2 AND molecules >= n / 1000
