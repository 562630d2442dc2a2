"""DuckDB statements that spell out, for a single machine, what the corpus queries return. Tests hold them to it."""

# The columns of ``source_mix`` that do not depend on the seed.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight if all sources that fill up sooner than this one are full.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# ``conversation_digests`` of the table ``conversations``. The marks of a turn have 15 characters, and each
# control string in it gains one.
CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS body,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS place
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || body || chr(10), '' ORDER BY place) AS all_turns,
           string_agg(if(speaker = 'assistant', body, ''), '' ORDER BY place) AS loss_text
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256,
       length(loss_text) AS loss_chars, sha256(loss_text) AS loss_sha256,
       length(all_turns) + (15 - 2) * n_turns + len(regexp_extract_all(
           all_turns, '<\\*(?:/?s>|\|(?:text|im_start|im_end|endoftext)\|>)|\[\\*/?INST\]'
       )) AS formatted_chars
FROM joined
"""
