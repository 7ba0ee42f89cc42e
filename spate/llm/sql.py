"""Reference implementations of selected queries in DuckDB SQL, run against a ``documents`` view."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_SUBSTRINGS_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS is_whole
        FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ),
    repeats AS (
        SELECT *, is_whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows
    ),
    judged AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ),
    texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[n + 1 : n + 5], ' ') FOR n IN range(greatest(len(words) - 4, 1))]) AS run
        FROM texts
        WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
        FROM shingles a JOIN shingles b USING (run)
        GROUP BY ALL
    ),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * size >= 85 * (a.n_shingles + b.n_shingles - size)
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON one = target
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

INFILLED_DOCUMENTS_SQL = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS content,
               regexp_extract_all(content, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
               len(units) AS n,
               [('0x' || sha256('42:' || doc_id)[8 * k + 1 : 8 * k + 8])::BIGINT FOR k IN range(4)] AS draws
        FROM documents
    ),
    parts AS (
        SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS opening,
               greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS closing,
               coalesce(array_to_string(units[1 : opening], ''), '') AS prefix,
               coalesce(array_to_string(units[opening + 1 : closing], ''), '') AS middle,
               coalesce(array_to_string(units[closing + 1 : n], ''), '') AS suffix,
               CASE WHEN n = 0 OR regexp_matches(content, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                    WHEN draws[4] % 100 < 80 THEN 'spm'
                    ELSE 'psm'
               END AS form
        FROM drawn
    )
    SELECT doc_id, n, form,
           if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                            ELSE content
                  END) AS output_sha256,
           sha256(content) AS restored_sha256
    FROM parts
"""
