"""DuckDB SQL reference implementations of selected ``queries``. They share no logic with the operators."""

from string import ascii_lowercase, ascii_uppercase

CHAT_TRANSCRIPTS = """
    WITH turns AS (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations WHERE conv_id NOT NULL),
    rendered AS (
        SELECT *, regexp_replace(text, '<([|]im_(start|end)[|]>)', '< \\1', 'g') || '<|im_end|>\n' AS body,
               '<|im_start|>' || role || '\n' || body AS piece,
               sum(length(piece)) OVER (
                   PARTITION BY conv_id
                   ORDER BY turn, list_position(['system', 'user', 'assistant', 'tool'], role),
                            sha256(length(role) || ':' || role || ':' || text)) AS stop
        FROM turns),
    chats AS (
        SELECT conv_id, list([role, text] ORDER BY stop) AS said, string_agg(piece, '' ORDER BY stop) AS text,
               string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY stop)
                   FILTER (role = 'assistant') AS targets
        FROM rendered GROUP BY conv_id)
    SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, len(said) AS n_turns, count(*) AS n_copies, text,
           coalesce(targets, '') AS targets
    FROM chats a
    WHERE NOT EXISTS (FROM chats b WHERE len(b.said) > len(a.said) AND b.said[:len(a.said)] = a.said)
    GROUP BY said, text, targets"""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER (equal ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
           count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
    WINDOW equal AS (PARTITION BY content)"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
                   translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(list(word) OVER five, ' ') AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM split)
        WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY i <= greatest(n - 5, 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
        WHERE 100 * shared >= 85 * (p.n + q.n - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""
