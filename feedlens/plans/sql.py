"""DuckDB SQL fragments shared by the reference queries.

The SQL favors simplicity over scalability so that it validates the Spark code independently
instead of duplicating its logic. The constants are common table expressions (CTEs).
"""


def words(text_col: str) -> str:
    return f"""CASE WHEN {text_col} = '' THEN [''] WHEN rtrim({text_col}, ' ') = '' THEN []
        ELSE string_split(rtrim({text_col}, ' '), ' ') END"""


def tags(text_col: str) -> str:
    return (
        f"[substr(w, 2) FOR w IN string_split({text_col}, ' ') IF starts_with(w, '#')]"
    )


def period_start(ts_col: str, seconds: int) -> str:
    micros = seconds * 1_000_000
    return f"(epoch_us({ts_col}) - (epoch_us({ts_col}) % {micros} + {micros}) % {micros}) // 1000"


def by_second(relation: str, ts_col: str) -> str:
    """Build SQL that adds each row's one-second `window_end_ms`, dropping null timestamps."""
    return f"""(SELECT *, {period_start(ts_col, 1)} + 1000 AS window_end_ms
        FROM {relation} WHERE {ts_col} IS NOT NULL)"""


def by_sliding_window(relation: str, ts_col: str) -> str:
    """Build SQL that explodes each row into its ten sliding windows, dropping null timestamps."""
    return f"""(SELECT *, {period_start(ts_col, 30)} + 30000 * unnest(range(1, 11)) AS window_end_ms
        FROM {relation} WHERE {ts_col} IS NOT NULL)"""


def averages(windowed: str, group_keys: str = "window_end_ms") -> str:
    return f"SELECT {group_keys}, count(*) AS n_posts, {MEANS} FROM {windowed} GROUP BY ALL"


def tag_counts(windowed: str) -> str:
    return f"SELECT window_end_ms, tag, count(*) AS n_occurrences FROM {windowed} GROUP BY ALL"


def top_ten(
    counts_sql: str, by: str = "n_occurrences", group: str = "window_end_ms"
) -> str:
    return f"""SELECT {group},
        row_number() OVER (PARTITION BY {group} ORDER BY {by} DESC, tag)::INT AS tag_rank,
        * EXCLUDE ({group})
        FROM ({counts_sql}) QUALIFY tag_rank <= 10"""


def with_nearest_center(points: str) -> str:
    """Build SQL that adds each point's nearest `center_id`, `squared_distance` and `distance`."""
    return f"""(SELECT p.*, c.center_id AS center_id,
            (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS squared_distance,
            sqrt(squared_distance) AS distance
        FROM (SELECT *, unnest((SELECT list(g) FROM geo_centers g)) AS c
              FROM (SELECT *, row_number() OVER () AS point FROM {points})) p
        QUALIFY row_number() OVER (PARTITION BY point ORDER BY squared_distance, center_id) = 1)"""


def with_sentiment_scores(relation: str, text_col: str) -> str:
    """Build SQL that adds the lexicon's `margin`, `prediction` and `n_matched` word count."""
    return f"""(SELECT *, (margin > 0)::INT AS prediction FROM {relation} JOIN (
        SELECT {text_col}, coalesce(sum(weight), 0)::DECIMAL(18, 3) AS margin,
            count(weight) AS n_matched
        FROM (SELECT {text_col}, unnest(string_split({text_col}, ' ')) AS word
              FROM (SELECT DISTINCT {text_col} FROM {relation}))
        LEFT JOIN term_weights ON term = word AND word <> ''
        GROUP BY ALL) USING ({text_col}))"""


def utc(ts_expr: str) -> str:
    return f"make_timestamp(epoch_us({ts_expr}))"


def _parse_double(field: str) -> str:
    pattern = (
        r"^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$"
    )
    return f"try_cast(regexp_extract({field}, '{pattern}', 1) AS DOUBLE)"


def _parse_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def _extract_json_field(path: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ({json_types})
        THEN try_cast(json_extract_string(doc, '$.{path}') AS {sql_type}) END"""


_JSON_INTEGER = ("'BIGINT', 'UBIGINT'", "BIGINT")
_JSON_NUMBER = ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")
_JSON_STRING = ("'VARCHAR'", "VARCHAR")

MEANS = """(sum(n_chars) // count(*))::BIGINT AS avg_chars,
    (sum(n_words) // count(*))::BIGINT AS avg_words"""

POSTS = rf"""
    measured AS (
        SELECT *, len({words("text")})::INT AS n_words, {tags("text")} AS tags,
            length(regexp_replace(text, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))::INT AS n_chars
        FROM posts),
    texts AS (SELECT * FROM measured WHERE text IS NOT NULL),
    located AS (SELECT *, geo.x, geo.y FROM measured WHERE isfinite(geo.x) AND isfinite(geo.y)),
    uses AS (SELECT post_id, user_id, ts, received_at, unnest(tags) AS tag FROM texts),
    post_words AS (
        SELECT post_id, user_id, received_at, generate_subscripts(pieces, 1)::INT AS word_no,
            unnest(pieces) AS word
        FROM (SELECT *, {words("text")} AS pieces FROM posts))"""

GEO_LINES = f"""
    geo_fields AS (
        SELECT line_id, line, {_parse_double("f[1]")} AS x, {_parse_double("f[2]")} AS y,
            coalesce(isfinite(x) AND isfinite(y), false) AS is_valid,
            {_parse_integer("f[3]")} AS ts_raw, {_parse_integer("f[4]")} AS user_id,
            CASE WHEN len(f) > 5 AND f[5] IN ('0', '1') THEN f[5]::INT END AS spam,
            CASE WHEN spam IS NOT NULL THEN array_to_string(f[6:], ',')
                 WHEN len(f) > 4 THEN array_to_string(f[5:], ',') END AS message,
            string_split(rtrim(line, ','), ',')[-1] AS last_field
        FROM (SELECT *, string_split(line, ',') AS f FROM geo_lines)),
    points AS (SELECT * FROM geo_fields WHERE is_valid)"""

REVIEW_LINES = f"""
    review_fields AS (
        SELECT line_id, line, {_parse_double("f[2]")} AS number,
            CASE WHEN len(f) < 2 THEN 'no_delimiter' WHEN number IN (0, 1) THEN 'ok'
                 ELSE 'bad_label' END AS status,
            CASE WHEN status = 'ok' THEN f[1] END AS sentence,
            CASE WHEN status = 'ok' THEN number::INT END AS label
        FROM (SELECT *, string_split(line, '  ' || chr(9)) AS f FROM review_lines)),
    reviews AS (SELECT line_id, sentence, label FROM review_fields WHERE status = 'ok')"""

FEED_LINES = f"""
    members AS (
        SELECT line_id, received_at, {_extract_json_field("id", *_JSON_INTEGER)} AS id,
            {_extract_json_field("limit.missed", *_JSON_INTEGER)} AS missed,
            {_extract_json_field("delete.id", *_JSON_INTEGER)} AS deleted_id,
            {_extract_json_field("timestamp_ms", *_JSON_INTEGER)} AS created_ms,
            {_extract_json_field("user.id", *_JSON_INTEGER)} AS user_id,
            {_extract_json_field("lang", *_JSON_STRING)} AS lang, {_extract_json_field("text", *_JSON_STRING)} AS text,
            {_extract_json_field("geo.x", *_JSON_NUMBER)} AS x, {_extract_json_field("geo.y", *_JSON_NUMBER)} AS y,
            CASE WHEN trim(line, ' ') = '' THEN 'blank'
                 WHEN id IS NOT NULL AND text IS NOT NULL THEN 'post'
                 WHEN deleted_id IS NOT NULL THEN 'delete'
                 WHEN json_type(doc, '$.limit') = 'OBJECT' THEN 'limit' ELSE 'bad' END AS kind
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM feed_lines))"""
