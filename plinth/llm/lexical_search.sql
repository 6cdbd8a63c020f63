-- The 50 documents with the highest whole-number BM25 score for each benchmark item, by scoring them all.
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        ) AS terms
    FROM documents
),
corpus AS (SELECT count(*) AS n_documents, sum(len(terms))::BIGINT AS n_terms FROM split WHERE len(terms) > 0),
postings AS (
    SELECT document, doc_id, n, term, count(*) AS tf
    FROM (SELECT document, doc_id, len(terms) AS n, unnest(terms) AS term FROM split)
    GROUP BY ALL
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus
    GROUP BY term, n_documents
),
asked AS (
    SELECT DISTINCT item_id,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
    FROM benchmark
),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, document, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
