"""DuckDB SQL equivalents of the ingest jobs. Queries read views named after the input tables."""

from starcast.sources.schemas import BUSINESS_PROFILES, USER_PROFILES

HAS_IDS = "coalesce(user_id <> '' AND business_id <> '', false)"
HAS_VALID_STARS = r"coalesce(regexp_full_match(stars, '[1-5](\.[0-9]+)?'), false)"
STARS = f"CASE WHEN {HAS_VALID_STARS} THEN CAST(left(stars, 1) AS INTEGER) END"
RATING_HEADER = "coalesce(ends_with(stars, 'stars'), false)"
REQUEST_HEADER = f"({RATING_HEADER} OR coalesce(user_id = 'user_id', false))"
SIGN_UP_DATE = """CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND NOT starts_with(member_since, '0000') THEN try_cast(member_since AS DATE) END"""

CLEAN_RATINGS = f"""
SELECT user_id, business_id, arg_max({STARS}, line_no) AS stars, max(line_no) AS line_no, count(*) AS n_lines
FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_STARS}
GROUP BY user_id, business_id
"""

REQUESTS = f"""
SELECT line_no, user_id, business_id, {STARS} AS true_stars
FROM score_requests WHERE {HAS_IDS} AND NOT {REQUEST_HEADER}
"""

LABELLED_REQUESTS = f"SELECT * FROM ({REQUESTS}) WHERE true_stars IS NOT NULL"

VALID_EVENTS = f"""
SELECT DISTINCT event_id, user_id, business_id, {STARS} AS stars, rated_at, received_at
FROM rating_events WHERE {HAS_IDS} AND {HAS_VALID_STARS} AND rated_at IS NOT NULL
"""

PARSED_RATING_LINES = f"""
WITH fields AS (
    SELECT line_no, file_name, raw_line, string_split(raw_line, ',') AS parts,
           parts[1] AS user_id, parts[2] AS business_id, parts[3] AS stars
    FROM rating_lines),
judged AS (
    SELECT *, CASE WHEN ends_with(raw_line, 'stars') THEN 'header'
                   WHEN len(parts) < 3 THEN 'short'
                   WHEN NOT {HAS_IDS} THEN 'missing_id'
                   WHEN NOT {HAS_VALID_STARS} THEN 'bad_stars'
                   ELSE 'ok' END AS status
    FROM fields)
SELECT line_no, file_name, status, user_id, business_id, {STARS} AS stars FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_no, file_name, status FROM judged WHERE status <> 'ok'
"""

# SQL templates, keyed by profile field type, that extract and cast the value at a JSON path.
_JSON_CASTS = {
    "string": "doc ->> '{path}'",
    "double": "try_cast(doc ->> '{path}' AS DOUBLE)",
    "bigint": "try_cast(trunc(try_cast(doc ->> '{path}' AS DECIMAL(38, 12))) AS BIGINT)",
    "map<string,string>": """CASE WHEN json_type(doc, '{path}') = 'OBJECT'
        THEN list_sort(map_entries(try_cast(doc -> '{path}' AS MAP(VARCHAR, VARCHAR)))) END""",
}


def _parsed_profiles_sql(table: str, field_types: dict[str, str]) -> str:
    columns = ", ".join(
        f"{_JSON_CASTS[dtype].format(path=f'$.{name}')} AS {name}"
        for name, dtype in field_types.items()
    )
    return f"""
    WITH documents AS (SELECT line_no, try_cast(raw_line AS JSON) AS doc FROM {table}),
    judged AS (
        SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                       WHEN coalesce(doc ->> '$.{next(iter(field_types))}', '') = '' THEN 'missing_id'
                       ELSE 'ok' END AS status
        FROM documents)
    SELECT line_no, status, {columns} FROM judged WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT line_no, status FROM judged WHERE status <> 'ok'
    """


PARSED_USER_LINES = _parsed_profiles_sql(
    "user_lines", {field.name: field.dataType.simpleString() for field in USER_PROFILES}
)

PARSED_BUSINESS_LINES = _parsed_profiles_sql(
    "business_lines",
    {field.name: field.dataType.simpleString() for field in BUSINESS_PROFILES},
)

_INPUT_CHECKS = [
    ("rating_header", "ratings", RATING_HEADER),
    ("rating_missing_id", "ratings", f"NOT {RATING_HEADER} AND NOT {HAS_IDS}"),
    (
        "rating_bad_stars",
        "ratings",
        f"NOT {RATING_HEADER} AND {HAS_IDS} AND NOT {HAS_VALID_STARS}",
    ),
    (
        "rating_superseded",
        "ratings",
        f"{HAS_IDS} AND {HAS_VALID_STARS} AND line_no NOT IN (SELECT line_no FROM ({CLEAN_RATINGS}))",
    ),
    ("request_header", "score_requests", REQUEST_HEADER),
    ("request_missing_id", "score_requests", f"NOT {REQUEST_HEADER} AND NOT {HAS_IDS}"),
    (
        "request_repeated",
        "score_requests",
        f"""NOT {REQUEST_HEADER} AND {HAS_IDS}
            AND line_no NOT IN (SELECT min(line_no) FROM ({REQUESTS}) GROUP BY user_id, business_id)""",
    ),
    (
        "user_null_field",
        "user_profiles",
        " OR ".join(f"{name} IS NULL" for name in USER_PROFILES.names),
    ),
    (
        "user_bad_date",
        "user_profiles",
        f"member_since IS NOT NULL AND {SIGN_UP_DATE} IS NULL",
    ),
    (
        "business_null_number",
        "business_profiles",
        "stars IS NULL OR review_count IS NULL OR latitude IS NULL OR longitude IS NULL",
    ),
]

INPUT_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER ({fail_condition}) AS n_failed FROM {table}"
    for name, table, fail_condition in _INPUT_CHECKS
)

PROFILE_COVERAGE = f"""
WITH pairs AS (
    SELECT 'rating' AS source, user_id, business_id FROM ({CLEAN_RATINGS})
    UNION ALL SELECT 'request', user_id, business_id FROM ({REQUESTS})),
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM user_profiles) AS has_user_profile,
              business_id IN (SELECT business_id FROM business_profiles) AS has_business_profile
    FROM pairs),
cases AS (
    FROM unnest(['rating', 'request']) s(source), unnest([true, false]) u(has_user_profile),
         unnest([true, false]) b(has_business_profile))
SELECT source, has_user_profile, has_business_profile, count(user_id) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses
FROM cases LEFT JOIN flagged USING (source, has_user_profile, has_business_profile)
GROUP BY ALL
"""

EXACT_INPUT_SIZES = f"""
WITH pairs AS (
    SELECT 'rating' AS origin, user_id, business_id FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_STARS}
    UNION ALL SELECT 'request', user_id, business_id FROM ({REQUESTS}))
SELECT source, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses, count(DISTINCT (user_id, business_id)) AS n_pairs
FROM pairs, unnest([origin, 'both']) s(source) GROUP BY source
"""
