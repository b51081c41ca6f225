"""DuckDB SQL equivalents of the corpus query columns that do not depend on a model or seed."""

_TEXTS_CTE = r"""
    texts AS (
        SELECT doc_id, source, coalesce(text, '') AS text,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
"""

EXACT_DUPLICATES = f"""
    WITH {_TEXTS_CTE}
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY text)
"""

TEXT_METRICS = rf"""
    WITH {_TEXTS_CTE},
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS first_word,
            unnest([words[first:first + 4] FOR first IN range(1, len(words) - 3)]) AS five
        FROM texts
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT first_word + ahead) AS n_repeat_words
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
            range(5) AS steps(ahead)
        GROUP BY doc_id
    ),
    lined AS (
        SELECT *,
            [l FOR l IN split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM texts
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
        len(words) < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * len(words)
            AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)
"""

CONVERSATION_DIGESTS = """
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    ),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
            string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
        FROM turns GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
        sha256(trained) AS loss_sha256
    FROM joined
"""
