WITH texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
following AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, '') AS ahead
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
places AS (
    SELECT doc_id, place, label FROM following
    JOIN (VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
                 ('cc by nc ', 'cc-by-nc')) phrases(phrase, label) ON starts_with(ahead, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
