WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT place, first, count(*) OVER (PARTITION BY place, words[first:first + 7]) AS times
    FROM (SELECT place, words, unnest(range(1, len(words) - 6)) AS first FROM texts)
), repeated AS (
    SELECT place, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT place, unnest(range(first, first + 8)) AS word FROM windows WHERE times > 1)
    GROUP BY place
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           list_filter(string_split(text, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (place)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted
