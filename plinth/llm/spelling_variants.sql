-- The corpus's words with their forms and roots. Words one edit apart are found by deleting each letter in turn.
WITH RECURSIVE words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]{6,}')) AS run FROM documents)
    GROUP BY word
    HAVING n >= 5
),
shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
near (word, other) AS (
    SELECT one.word, other.word FROM shortened one JOIN shortened other USING (place, rest) WHERE one.word != other.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON words.word = near.other
    GROUP BY near.word
),
formed AS MATERIALIZED (
    SELECT word, if(other_n >= 5 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(other_n >= 5 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
followed (word, root, onward) AS (
    SELECT word, word, form FROM formed
    UNION ALL
    SELECT followed.word, formed.word, formed.form FROM followed JOIN formed ON formed.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN followed USING (word) WHERE onward IS NULL
