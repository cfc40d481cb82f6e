-- uses: scan_evidence_scores
SELECT disease_id, pos, evidence_id, score FROM scan_evidence_scores WHERE vocabulary = 'datatype'
