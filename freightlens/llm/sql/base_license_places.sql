-- The places where the words of a base phrase stand one after the other.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'),
        ('cc-by-nc', 'cc by nc')
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
runs AS (
    SELECT doc_id, place, unnest([
        string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING),
        string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    ]) AS phrase
    FROM numbered
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
places AS (SELECT DISTINCT doc_id, place, label FROM runs JOIN phrases USING (phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY 1, 2
