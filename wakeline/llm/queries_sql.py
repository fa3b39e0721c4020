"""DuckDB reference queries for the parts of the corpus job results that can be expressed in SQL."""

LISTED_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written_host,
        translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

CONTAMINATION_MATCHES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(' ' || replace(lower(text), 'ß', 'ss') || ' ', '[^\pL\pN]+', ' ', 'g') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_replace(' ' || replace(lower(text), 'ß', 'ss') || ' ', '[^\pL\pN]+', ' ', 'g') AS quoted
    FROM benchmark
)
SELECT doc_id, list(DISTINCT item_id ORDER BY item_id) AS item_ids
FROM texts JOIN items ON quoted <> ' ' AND contains(words, quoted)
GROUP BY doc_id
"""

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        AS run
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + ahead) AS repeats FROM repeated, range(5) AS steps(ahead) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

LICENSE_NAMES = r"""
WITH names(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')
), texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), runs AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text)
        AS run
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM runs JOIN names ON starts_with(run || ' ', phrase || ' ')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

# DuckDB has no CRC-32 function, so compute it bit by bit over the string's UTF-8 bytes.
CRC32 = """xor(4294967295, list_reduce(
    [(('0x' || hex(encode({text}))[2 * (i // 8) + 1:2 * (i // 8) + 2])::BIGINT >> (i % 8)) & 1
        FOR i IN range(8 * strlen({text}))],
    lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295::BIGINT))"""

WORD_LIKELIHOODS = rf"""
WITH texts AS (
    SELECT doc_id, {CRC32.format(text="doc_id::VARCHAR")} % 7 = 2 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || [' end']) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
