-- uses: validated_history reviewed_identifiers
SELECT
    h.* EXCLUDE (problem) REPLACE (
        coalesce(h.cik, r.cik) AS cik,
        if(h.cik IS NULL AND r.cik IS NOT NULL, r.identifier_quality, h.identifier_quality) AS identifier_quality
    ),
    CASE WHEN r.cik IS NULL THEN 'unmatched' WHEN h.cik IS NULL THEN 'filled'
        WHEN ltrim(h.cik, '0') = ltrim(r.cik, '0') THEN 'confirmed' ELSE 'conflict' END AS outcome
FROM validated_history h
LEFT JOIN reviewed_identifiers r ON r.ticker = h.ticker AND r.problem IS NULL
    AND h.valid_from >= r.valid_from AND h.valid_from < r.valid_to AND h.valid_to <= r.valid_to
