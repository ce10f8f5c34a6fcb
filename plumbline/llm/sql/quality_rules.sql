WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading
                || ' ' || lead(word, 3) OVER reading || ' ' || lead(word, 4) OVER reading AS passage
    FROM numbered_words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated_windows AS (
    SELECT doc_id, place FROM windows WHERE passage IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated_windows)
    GROUP BY doc_id
), duplicate_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), measures AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           coalesce(duplicate_lines.n, 0) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\p{Lu}]+', '', 'g')) AS n_capitals,
           length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '(?m)(\.\.\.|…)\r?$')) AS n_ellipsis_lines,
           length(regexp_replace(body, '[^\x00-\x08\x0E-\x1F\x{FFFD}]+', '', 'g')) AS n_unreadable
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN duplicate_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR 4 * n_symbols > n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR 10 * n_dup_lines > n_words
            OR 2 * n_capitals > word_chars
            OR 2 * n_letters < word_chars
            OR 30 * n_ellipsis_lines > n_words + 60
            OR 50 * n_unreadable > word_chars) AS kept
FROM measures
