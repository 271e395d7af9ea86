"""DuckDB reference SQL for the corpus queries that need neither a tokenizer nor a fitted model.

Words, n-grams and lines are compared as text, without the operators' hashes, filters or anchors.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

_TEXTS_CTE = """
texts AS (
    SELECT doc_id, source, coalesce(d.text, '') AS text FROM documents d WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doc_id ORDER BY d.text DESC NULLS LAST, source DESC NULLS LAST) = 1
)"""


def _build_ngram_ctes(text_expr, width):
    """Build CTEs of the n-gram (`run`) starting at each word, `whole` if it has `width` words."""
    lead_exprs = [f"lead(word, {offset}) OVER along" for offset in range(1, width)]
    return f"""
    words AS (
        SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS found FROM texts)
    ),
    runs AS (
        SELECT *, concat_ws(' ', word, {", ".join(lead_exprs)}) AS run,
            {lead_exprs[-1]} IS NOT NULL AS whole
        FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    )"""


def _build_repeated_word_ctes(width, condition):
    """Build CTEs that flag a word as `repeated` if it is in a full n-gram matching `condition`."""
    return f"""{_build_ngram_ctes("text", width)},
    covered AS (
        SELECT *, bool_or(marked) OVER (
            PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS repeated
        FROM (SELECT doc_id, place, word, whole AND {condition} AS marked FROM runs)
    )"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_TEXTS_CTE}, {_build_ngram_ctes(_LOWERCASE_TEXT, 5)},
shingles AS (SELECT DISTINCT doc_id, run FROM runs WHERE whole OR place = 1),
sizes AS (
    SELECT doc_id, count(run) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.n_shingles + b.n_shingles AS equal
    FROM sized a JOIN sized b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles, component_id, coalesce(first_copy, doc_id) AS representative
FROM sizes
JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (
    SELECT doc_id, min(other_id) AS first_copy FROM links WHERE equal GROUP BY doc_id
) USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH {_TEXTS_CTE}, {_build_repeated_word_ctes(13, "min(doc_id) OVER (PARTITION BY run) < doc_id")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (repeated) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT repeated), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH {_TEXTS_CTE}, {_build_repeated_word_ctes(3, "count(*) OVER (PARTITION BY doc_id, run) > 1")},
by_word AS (
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (repeated) AS n_repeat_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(line, {_WORD_PATTERN}) AS found,
        regexp_replace(lower(array_to_string(found, ' ')), '[0-9]+', '0', 'g') AS levelled
    FROM (
        SELECT doc_id, source, first_copy, unnest(string_split(text, chr(10))) AS line
        FROM (SELECT *, min(doc_id) OVER (PARTITION BY text) AS first_copy FROM texts)
    )
    WHERE regexp_matches(line, {_WORD_PATTERN})
),
judged AS (
    SELECT *, count(DISTINCT first_copy) OVER (PARTITION BY source, levelled) > greatest(
        4, least(1000, 0.005 * count(DISTINCT first_copy) OVER (PARTITION BY source))) AS common
    FROM lines
),
by_line AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines,
        coalesce(sum(len(found)) FILTER (common), 0)::BIGINT AS n_removed_words,
        count(*) FILTER (common) AS n_removed_lines
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, depleted, n_removed_words, n_removed_lines
FROM (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        100 * n_removed_words > 50 * n_words AS depleted
    FROM by_word JOIN by_line USING (doc_id)
)
"""

_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"

BENCHMARK_MATCHES = f"""
WITH {_TEXTS_CTE},
counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length
    FROM (SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT}, {_TERM_PATTERN})) AS term FROM texts)
    GROUP BY doc_id, term
),
totals AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts),
gains AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
        1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // n_terms)) AS impact
    FROM counts, totals
),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all({_LOWERCASE_TEXT}, {_TERM_PATTERN})) AS term
    FROM (SELECT item_id, max(text) AS text FROM benchmark WHERE item_id IS NOT NULL GROUP BY ALL)
),
scores AS (
    SELECT item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM asked JOIN gains USING (term) GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 50
"""


def loop_report(sequences_sql):
    """Build the SQL for the periodic run report.

    `sequences_sql` is a query over `texts` that returns each `doc_id` with its list of `words`.
    A run overlaps itself by at least five words, so it appears as consecutive matching 5-grams.
    """
    return f"""
    WITH {_TEXTS_CTE}, sequences AS MATERIALIZED ({sequences_sql}),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
        FROM sequences
    ),
    grams AS MATERIALIZED (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS gram
        FROM words QUALIFY len(gram) = 5
    ),
    matches AS (
        SELECT doc_id, a.place, b.place - a.place AS lag,
            a.place - row_number() OVER (PARTITION BY doc_id, lag ORDER BY a.place) AS line
        FROM grams a JOIN grams b USING (doc_id, gram) WHERE a.place < b.place
    ),
    runs AS MATERIALIZED (
        SELECT doc_id, start, length, min(lag) AS period
        FROM (
            SELECT doc_id, lag, min(place) AS start, count(*) + 4 + lag AS length
            FROM matches GROUP BY doc_id, lag, line
        )
        WHERE length >= 4 * lag GROUP BY ALL
    ),
    by_run AS (
        SELECT doc_id, count(*) AS n_runs,
            first(runs ORDER BY length DESC, start, period) AS longest,
            string_agg(concat(start, ',', length, ',', period, chr(10)), '' ORDER BY start, period)
            AS lines
        FROM runs GROUP BY doc_id
    ),
    kept AS (
        SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
        FROM words ANTI JOIN (
            SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs
        ) USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
        1000 * longest.length // longest.period AS exponent_milli,
        sha256(coalesce(lines, '')) AS runs_sha256,
        sha256(coalesce(collapsed, '')) AS collapsed_sha256
    FROM sequences LEFT JOIN by_run USING (doc_id) LEFT JOIN kept USING (doc_id)
    """


DOCUMENT_WORDS = (
    f"SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM texts"
)

LOOP_REPORT = loop_report(DOCUMENT_WORDS)
