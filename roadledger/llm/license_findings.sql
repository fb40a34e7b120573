WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words,
           list_filter(
               list_transform(list_zip(words, words[2:], words[3:]), lambda w, i: {
                   'word': i - 1,
                   'label': CASE WHEN w[1] IN ('mit', 'apache') AND w[2] = 'license' THEN w[1]
                                 WHEN w[1] = 'general' AND w[2] = 'public' AND w[3] = 'license' THEN 'gpl' END}),
               lambda place: place.label IS NOT NULL) AS places
    FROM texts
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].word AS first_word, places[-1].word AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ','), '') AS base_labels
FROM found
