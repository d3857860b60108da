"""DuckDB SQL equivalents of the queries in `holdfast.llm.queries` that can be expressed in SQL."""

# Mines triplets from the `labelled_vectors` relation, which the enclosing statement must define.
TRIPLETS_SQL = """
points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS point
    FROM labelled_vectors
    WHERE label IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
           list_inner_product(anchor.point, other.point)::BIGINT AS score
    FROM points AS anchor JOIN points AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
       (row_number() OVER (
           PARTITION BY anchor_id, positives.vec_id ORDER BY scored.score DESC, scored.vec_id
       ))::INT AS rank,
       scored.vec_id AS negative_id,
       positives.score AS positive_score, scored.score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT scored.alike AND 100 * scored.score BETWEEN 50 * positives.score AND 95 * positives.score
QUALIFY rank <= 3
"""

HARD_NEGATIVES_SQL = f"WITH labelled_vectors AS (FROM embeddings), {TRIPLETS_SQL}"

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest(list_transform(
            range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
        )) AS phrase
        FROM pieces, range(1, 4) AS sizes (size)
    )
    GROUP BY ALL
),
cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[:k], ' ') AS head,
           array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, size)) AS k FROM counts WHERE f >= 10)
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r,
           (1000000::HUGEINT * a * a // (heads.f::HUGEINT * tails.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
),
surrounded AS (
    SELECT lang, phrase, max(a) AS longer
    FROM (SELECT lang, a, unnest([head, tail]) AS phrase FROM cuts)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY ALL) USING (lang)
LEFT JOIN surrounded USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 50 * a
QUALIFY rank <= 2000
"""
