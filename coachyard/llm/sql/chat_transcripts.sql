WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), pieces AS (
    SELECT conv_id, role, text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, sha256(text)) AS place,
           '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) AS header,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns
), histories AS (
    SELECT conv_id, list([role, text] ORDER BY place) AS history FROM pieces GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, len(history) AS n_turns, count(*) AS n_copies
    FROM histories own
    WHERE NOT EXISTS (
        SELECT 1 FROM histories other
        WHERE other.history[1] = own.history[1] AND len(other.history) > len(own.history)
          AND other.history[1:len(own.history)] = own.history)
    GROUP BY history
), placed AS (
    SELECT *, 0 AS part,
           CAST(sum(length(header || body) + 1)
                OVER (PARTITION BY conv_id ORDER BY place) - 1 AS BIGINT) AS stop
    FROM pieces
)
SELECT m.conv_id, part, n_turns, n_copies,
       string_agg(header || body || chr(10), '' ORDER BY place) AS text,
       count(*) FILTER (role = 'assistant') AS n_replies,
       coalesce(string_agg((stop - length(body)) || '-' || stop, ',' ORDER BY place)
                FILTER (role = 'assistant'), '') AS trained_spans
FROM maximal m JOIN placed p ON p.conv_id IS NOT DISTINCT FROM m.conv_id
GROUP BY ALL
