"""DuckDB reference queries for cross-checking the results that SQL can express. Not designed to scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
pairs AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next FROM texts),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle FROM pairs WHERE next IS NOT NULL OR n = 1),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXT_STATISTICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase FROM tokens
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), word_lists AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), grams AS (
    SELECT lang, size,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM word_lists, range(1, 5) AS sizes(size)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM word_lists GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM grams GROUP BY lang, size, phrase HAVING count(*) >= 30
), cuts AS (
    SELECT *, array_to_string(words[1 : k], ' ') AS head, array_to_string(words[k + 1 : size], ' ') AS tail
    FROM frequent, range(1, 4) AS places(k) WHERE k < size
), weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, heads.a AS l, tails.a AS r,
        (2000000 * cuts.a::HUGEINT // (heads.a::HUGEINT + tails.a))::BIGINT AS score
    FROM cuts
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent AS tails ON tails.lang = cuts.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(a) AS longer
    FROM frequent, range(1, 5) AS starts(i), range(1, 5) AS ends(j)
    WHERE i < j AND j <= size AND j - i + 1 < size GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) LEFT JOIN enclosed USING (lang, phrase)
WHERE 100 * coalesce(longer, 0)::HUGEINT < 80 * a::HUGEINT
QUALIFY rank <= 2000
"""
