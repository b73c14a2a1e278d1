"""DuckDB SQL fragments shared by the reference queries.

These implement the same rules as the Spark expressions, using a different approach where possible, so that a bug in
one implementation is not repeated in the other.
"""

WHITESPACE_CHARS = r"\s\x0b\x1c-\x1f\x85\pZ"

_NULL_MARKERS = """
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
_DIGITS_PATTERN = "[0-9]+(_[0-9]+)*"
_AMOUNT_PATTERN = rf"(?i)[+-]?(({_DIGITS_PATTERN}\.?({_DIGITS_PATTERN})?|\.{_DIGITS_PATTERN})(e[+-]?{_DIGITS_PATTERN})?|inf|infinity)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"NOT coalesce(regexp_matches({text}, '[^{WHITESPACE_CHARS}]'), false)"


def null_if_marker(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({_NULL_MARKERS}) THEN {text} END"


def products(catalog: str) -> str:
    return f"(SELECT DISTINCT * FROM {catalog})"


LABELLED = "(SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM catalog_train)"
UNLABELLED = "(SELECT *, NULL::DOUBLE AS price FROM catalog_test)"
CATALOGS = f"(SELECT 'train' AS split, * FROM {LABELLED} UNION ALL SELECT 'test', * FROM {UNLABELLED})"
PRODUCTS = products(CATALOGS)
VECTORS = """(
    SELECT 'image' AS model, 384 AS width, * FROM image_vectors UNION ALL SELECT 'text', 1024, * FROM text_vectors
)"""


def _last_line_value(prefix: str) -> str:
    return strip_whitespace(
        f"replace(list_filter(lines, lambda line: starts_with(line, '{prefix}'))[-1], '{prefix}', '')"
    )


def with_line_fields(catalog: str) -> str:
    """Build a subquery that adds ``item_name``, ``bullet_points``, ``value`` and the raw unit as ``spelling``."""
    return f"""(
    SELECT * EXCLUDE (lines),
        {_last_line_value("Item Name:")} AS item_name,
        [{strip_whitespace("line[strpos(line, ':') + 1:]")} FOR line IN lines IF starts_with(line, 'Bullet Point')]
            AS bullet_points,
        CASE WHEN regexp_full_match({_last_line_value("Value:")}, '{_AMOUNT_PATTERN}')
            THEN try_cast(replace({_last_line_value("Value:")}, '_', '') AS DOUBLE) END AS value,
        {_last_line_value("Unit:")} AS spelling
    FROM (
        SELECT *, [{strip_whitespace("line")} FOR line IN string_split(coalesce(catalog_content, ''), chr(10))] AS lines
        FROM {catalog}
    )
)"""


def parse_catalog(catalog: str) -> str:
    """Build a subquery that parses a catalog into seven columns and resolves unit aliases."""
    return f"""(
    SELECT sample_id, item_name, bullet_points, value, coalesce(unit, spelling) AS unit, image_link, price
    FROM {with_line_fields(catalog)} LEFT JOIN unit_aliases USING (spelling)
)"""


def parse_catalog_with_nulls(catalog: str) -> str:
    """Build a subquery that parses a catalog and replaces missing-value markers with null."""
    replacements = ", ".join(
        f"{null_if_marker(name)} AS {name}"
        for name in ("item_name", "unit", "image_link")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {parse_catalog(catalog)})"


CLEANED = f"""(
    SELECT * FROM {parse_catalog_with_nulls(LABELLED)}
    WHERE item_name IS NOT NULL AND unit IS NOT NULL AND value BETWEEN 0 AND 561.4 AND price BETWEEN 0 AND 437.578
)"""


def tabular(cleaned_catalog: str) -> str:
    """Build a subquery that concatenates a cleaned catalog's item name and bullet points into ``text``."""
    return f"""(
    SELECT sample_id,
        coalesce(item_name, '') || ' ' || coalesce(list_aggr(bullet_points, 'string_agg', ' '), '') AS text,
        value, unit, price
    FROM {cleaned_catalog}
)"""


TRAINABLE = f"(SELECT * FROM {tabular(CLEANED)} WHERE NOT {is_blank('text')})"

_PACK_PHRASES = (
    r"\(pack of N\)",
    "pack of N",
    "N~-~pack",
    "N~packs",
    "case of N",
    "set of N",
    "N~count",
    "N~ct",
    f"N~x[{WHITESPACE_CHARS}]",
    "includes N boxes",
    "N~cans",
    "N~bottles",
)
PACK_COUNTS = "[{}]".format(
    ", ".join(
        f"try_cast(regexp_extract(catalog_content, '(?i){pattern}', 1) AS BIGINT)"
        for pattern in (
            phrase.replace("N", "([0-9]+)").replace("~", f"[{WHITESPACE_CHARS}]*")
            for phrase in _PACK_PHRASES
        )
    )
)
PRIORITY_PACK_QTY = (
    f"coalesce(list_filter({PACK_COUNTS}, lambda n: n IS NOT NULL)[1], 1)"
)
LEFTMOST_PACK_QTY = r"""coalesce(try_cast(regexp_extract(
    regexp_extract(catalog_content, '(?i)\(pack of [0-9]+\)|[0-9]+ per case|pk- [0-9]+'), '[0-9]+') AS BIGINT), 1)"""
SEARCHED_VALUE = f"""coalesce(try_cast(
    regexp_extract(catalog_content, '(?i)value:[{WHITESPACE_CHARS}]*([0-9.]+)', 1) AS DOUBLE), 0)"""

_UNIT_PATTERN = rf"'(?i:unit:)([\pL\pN_{WHITESPACE_CHARS}]+)'"
_UNIT_MATCH = strip_whitespace(f"regexp_extract(catalog_content, {_UNIT_PATTERN}, 1)")
SEARCHED_UNIT = f"""CASE WHEN regexp_matches(catalog_content, {_UNIT_PATTERN})
    THEN {strip_whitespace(f"split_part({_UNIT_MATCH}, chr(10), 1)")} ELSE 'unknown' END"""

_WEIGHT_PATTERN = rf"'(?i)([0-9]+\.?[0-9]*)[{WHITESPACE_CHARS}]*(ounce|oz|pound)'"
OUNCES = f"""try_cast(regexp_extract(catalog_content, {_WEIGHT_PATTERN}, 1) AS DOUBLE)
    * CASE WHEN lower(regexp_extract(catalog_content, {_WEIGHT_PATTERN}, 2)) = 'pound' THEN 16 ELSE 1 END"""
BRAND = f"""CASE WHEN regexp_matches(catalog_content, 'Item Name:[^,]')
    THEN coalesce(list_aggr(
        regexp_extract_all(regexp_extract(catalog_content, 'Item Name:([^,]+)', 1), '[^{WHITESPACE_CHARS}]+')[:2],
        'string_agg', ' '), '')
    ELSE 'unknown' END"""
CLEANED_TEXT = f"""regexp_replace(
    regexp_replace(lower(coalesce(catalog_content, 'nan')), 'item name:|bullet point [0-9]+:', '', 'g'),
    '[^a-z0-9{WHITESPACE_CHARS}]', '', 'g')"""
DOWNLOAD_FILE_NAME = (
    "list_filter(string_split(image_link, '/'), lambda segment: segment <> '')[-1]"
)


def first_seen_codes(category_expr: str, alias: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (ORDER BY first_sample_id) - 1 AS {alias}_code
    FROM (SELECT {category_expr} AS {alias}, min(sample_id) AS first_sample_id FROM catalog_train GROUP BY 1)
)"""


def cleaned_texts(catalog: str) -> str:
    return f"(SELECT sample_id, {CLEANED_TEXT} AS text FROM {catalog})"


def term_occurrences(documents: str, pairs: bool) -> str:
    """Build a subquery with one (``sample_id``, ``term``) row per occurrence. Expects deduplicated documents."""
    return rf"""(
    SELECT * FROM (
        SELECT sample_id, unnest([token, CASE WHEN {pairs} THEN token || ' ' || next_token END]) AS term
        FROM (
            SELECT sample_id, token, lead(token) OVER (PARTITION BY sample_id ORDER BY place) AS next_token
            FROM (
                SELECT sample_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
                FROM (SELECT sample_id, regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}') AS tokens FROM {documents})
            )
            WHERE token NOT IN (SELECT word FROM stop_words)
        )
    ) WHERE term IS NOT NULL
)"""


def vocabulary(documents: str, vocab_size: int, pairs: bool) -> str:
    return f"""(
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS column_no, total_count, doc_count,
        ln((1 + (SELECT count(*) FROM {documents})) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS total_count, count(DISTINCT sample_id) AS doc_count
        FROM {term_occurrences(documents, pairs)} GROUP BY term ORDER BY total_count DESC, term LIMIT {vocab_size}
    )
)"""


def term_weights(
    train_documents: str, documents: str, vocab_size: int, pairs: bool
) -> str:
    """Build a subquery of TF-IDF weights for ``documents`` using the vocabulary fitted on ``train_documents``."""
    return f"""(
    SELECT sample_id, term, column_no, raw / sqrt(sum(raw * raw) OVER (PARTITION BY sample_id)) AS weight
    FROM (
        SELECT sample_id, term, column_no, count(*) * any_value(idf) AS raw
        FROM {term_occurrences(documents, pairs)} JOIN {vocabulary(train_documents, vocab_size, pairs)} USING (term) GROUP BY ALL
    )
)"""


def sound_vector(vector: str, dimension: int | str) -> str:
    return f"[CASE WHEN isfinite(x) THEN x ELSE 0 END::FLOAT FOR x IN list_resize(coalesce({vector}, []), {dimension})]"


def smape(actual: str, predicted: str) -> str:
    return f"100 * avg(abs({actual} - {predicted}) / greatest((abs({actual}) + abs({predicted})) / 2, 1e-9))"


USABLE_PREDICTIONS = """(
    SELECT DISTINCT run_name, sample_id, scored_at, log_prediction, price AS y, exp(log_prediction) - 1 AS p,
        greatest(exp(log_prediction) - 1, 0) AS floored
    FROM holdout_predictions WHERE isfinite(price) AND isfinite(log_prediction) AND isfinite(exp(log_prediction))
)"""
