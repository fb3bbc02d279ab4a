WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, part AS words, array_to_string(part, ' ') AS phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(flatten([
            [words[head:head + width - 1] FOR head IN range(1, len(words) - width + 2)]
            FOR width IN range(1, 6)])) AS part
        FROM pieces
    )
    GROUP BY lang, part
    HAVING f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut
    FROM frequent candidate
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = candidate.lang AND len(longer.words) > len(candidate.words)
          AND longer.f >= candidate.f
          AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' '))
), weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * cuts.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    JOIN totals ON totals.lang = cuts.lang
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
