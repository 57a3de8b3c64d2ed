"""Reference DuckDB SQL for the results that some of the jobs compute from `documents`."""

_DOCUMENT_WORDS_SQL = r"""
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS_SQL}),
windows AS (
    SELECT row_id, coalesce(doc_id, 9223372036854775807) AS rank,
           unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS run
    FROM docs),
repeated AS (SELECT row_id, start FROM windows QUALIFY rank > min(rank) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT row_id, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS_SQL}),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM docs),
repeated AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n_covered
    FROM (SELECT row_id, unnest(range(start, start + 3)) AS place FROM repeated)
    GROUP BY row_id),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_id)"""
