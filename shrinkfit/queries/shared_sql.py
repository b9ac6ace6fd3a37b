"""DuckDB SQL fragments shared by the reference queries.

The SQL is deliberately unoptimized: full sorts, one window per effect and one copy of the rows per candidate. It
also defines its own constants, so that it checks the Spark jobs and their settings independently.
"""

from __future__ import annotations

from collections.abc import Mapping

COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "year": "year_of_release",
    "weekday": "rateday",
    "genres": "genres",
}
DEFAULT_PENALTIES = {
    "movie": 3.85,
    "user": 4.8,
    "year": 37,
    "weekday": 176000,
    "genres": 6.5,
}
ZERO_PENALTIES = dict.fromkeys(COLUMNS, 0)

RATING = "user_id, movie_id, rating, rated_at"
RATING_AND_LEVEL_COLUMNS = "rating, " + ", ".join(COLUMNS.values())
RMSE = "sqrt(avg((pred - rating) ** 2))"


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}, ' ') AS BIGINT) END"


def parse_decimal(expr: str) -> str:
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}, ' ') AS DOUBLE) END"


def extract_release_year(title: str) -> str:
    return f"({parse_integer(f'left(right({title}, 5), -1)')})::INT"


def epoch_to_weekday(seconds: str) -> str:
    return f"((({seconds} % 604800 + 604800) % 604800 // 86400 + 3) % 7 + 1)::INT"


def epoch_to_date(seconds: str) -> str:
    date_expr = f"DATE '1970-01-01' + floor({seconds} / 86400)::INT"
    return (
        f"CASE WHEN {seconds} BETWEEN -2208988800 AND 253402300799 THEN {date_expr} END"
    )


def split_genres(genres: str) -> str:
    return f"list_distinct([trim(name, ' ') FOR name IN string_split({genres}, '|') IF trim(name, ' ') != ''])"


def filter_valid(table: str) -> str:
    return f"(FROM {table} WHERE rating BETWEEN 0.5 AND 5)"


def enrich_rows(relation: str, timestamp_col: str = "rated_at") -> str:
    return f"""(
        SELECT r.*, title, genres, {extract_release_year("title")} AS year_of_release, {epoch_to_weekday(timestamp_col)} AS rateday
        FROM {relation} r LEFT JOIN movies USING (movie_id))"""


def unpivot_levels(relation: str) -> str:
    """Unpivot to one row per input row and factor, adding `factor` and `level` columns."""
    factor_selects = (
        f"SELECT *, '{name}' AS factor, {column}::VARCHAR AS level FROM source"
        for name, column in COLUMNS.items()
    )
    return f"(WITH source AS MATERIALIZED (FROM {relation}) {' UNION ALL '.join(factor_selects)})"


def parse_movie_fields(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (pieces), pieces[1] AS id_text, {parse_integer("pieces[1]")} AS movie_id,
               coalesce(pieces[2], '') AS title, coalesce(array_to_string(pieces[3:], '::'), '') AS genres
        FROM (SELECT *, string_split(raw_line, '::') AS pieces FROM {relation}))"""


def parse_rating_fields(relation: str) -> str:
    return rf"""(
        SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                       WHEN len(f) != 4 THEN 'field_count'
                       WHEN user_id IS NULL OR movie_id IS NULL
                         OR rating IS NULL AND trim(f[3], ' ') NOT IN ('', 'NA')
                         OR rated_at IS NULL AND trim(f[4], ' ') NOT IN ('', 'NA') THEN 'bad_number'
                       ELSE 'ok' END AS status
        FROM (SELECT *, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS movie_id,
                     {parse_decimal("f[3]")} AS rating, {parse_integer("f[4]")} AS rated_at
              FROM (SELECT *, regexp_split_to_array(raw_line, '::|\t') AS f FROM {relation})))"""


def with_stratum(relation: str) -> str:
    return f"""(
        WITH source AS MATERIALIZED (FROM {relation})
        SELECT *, greatest(1, len([b FOR b IN breaks IF b < rating]))::INT AS stratum
        FROM (SELECT *,
               (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) FROM source) AS breaks
              FROM source))"""


def rank_by_sampling_hash(relation: str, seed: str) -> str:
    """Add `stratum`, `stratum_size` and `turn`, the row's 0-based rank by sampling hash within its stratum."""
    hash_expr = f"md5(concat('{seed}|', user_id, '|', movie_id, '|', rated_at, '|', floor(rating * 2)::INT))"
    return f"""(
        SELECT * EXCLUDE (breaks), count(*) OVER (PARTITION BY stratum) AS stratum_size,
               row_number() OVER (PARTITION BY stratum ORDER BY {hash_expr}, rating) - 1 AS turn
        FROM {with_stratum(relation)})"""


def held_out(relation: str, seed: str, percent: int) -> str:
    """Flag enriched rows as `drawn` (sampled for holdout) and `covered` (every level occurs in an unsampled row)."""
    covered_expr = " AND ".join(
        f"bool_or(NOT drawn) OVER (PARTITION BY {column})"
        for column in COLUMNS.values()
    )
    return f"""(
        SELECT *, {covered_expr} AS covered
        FROM (SELECT rated_at, {RATING_AND_LEVEL_COLUMNS}, turn * 100 < stratum_size * {percent} AS drawn
              FROM {rank_by_sampling_hash(relation, seed)}))"""


def with_fitted_effects(
    relation: str,
    penalties: Mapping[str, object] = DEFAULT_PENALTIES,
    full_residual: bool = False,
    per: str | None = None,
) -> str:
    """Add `mu`, each `n_<factor>` and `b_<factor>`, and the predictions `pred` and `filled`.

    `pred` is null if any effect is missing, while `filled` treats missing effects as zero. Factors are fitted to
    the `is_train` rows in the order of `penalties`, separately for each value of `per`.
    """
    group_cols = [per] if per else []
    sql = f"SELECT *, avg(rating) FILTER (is_train) OVER ({f'PARTITION BY {per}' if per else ''}) AS mu FROM {relation}"
    effect_cols: list[str] = []
    for name, penalty in penalties.items():
        subtracted_cols = [
            effect
            for effect in effect_cols
            if full_residual or (name, effect) != ("genres", "b_weekday")
        ]
        sql = f"""
        SELECT *, count(*) FILTER (is_train) OVER level AS n_{name},
               sum({" - ".join(["rating", "mu", *subtracted_cols])}) FILTER (is_train) OVER level
                   / (count(*) FILTER (is_train) OVER level + ({penalty})::DOUBLE) AS b_{name}
        FROM ({sql}) WINDOW level AS (PARTITION BY {", ".join([*group_cols, COLUMNS[name]])})"""
        effect_cols.append(f"b_{name}")
    zero_filled_sum = " + ".join(f"coalesce({effect}, 0)" for effect in effect_cols)
    return f"(SELECT *, mu + {' + '.join(effect_cols)} AS pred, mu + {zero_filled_sum} AS filled FROM ({sql}))"


def summarize_effects(fitted_relation: str) -> str:
    """Summarize a fitted model as `factor`, `level`, `n` and `effect` columns."""
    factor_selects = (
        f"SELECT '{name}', {column}::VARCHAR, count(*), any_value(b_{name}) FROM fit GROUP BY {column}"
        for name, column in COLUMNS.items()
    )
    return f"""(
        WITH fit AS MATERIALIZED (FROM {fitted_relation} WHERE is_train)
        SELECT 'mu' AS factor, NULL::VARCHAR AS level, count(*) AS n, avg(rating) AS effect FROM fit HAVING count(*) > 0
        UNION ALL {" UNION ALL ".join(factor_selects)})"""


def union_with_training(relation: str) -> str:
    """Union the training rows with other enriched rows, which get `is_train = false`."""
    return f"(FROM {TRAINING} UNION ALL BY NAME SELECT *, false AS is_train FROM {relation})"


def score_rows(relation: str) -> str:
    """Score enriched rows with the default model."""
    return f"(FROM {with_fitted_effects(union_with_training(relation))} WHERE NOT is_train)"


TRAINING = f"(SELECT *, true AS is_train FROM {enrich_rows(filter_valid('ratings'))})"
TRAINING_AND_PROBES = union_with_training(enrich_rows(filter_valid("probe_ratings")))
FITTED_TRAINING = with_fitted_effects(TRAINING)
SCORED_PROBES = score_rows(enrich_rows(filter_valid("probe_ratings")))
COVERED_PROBES = f"(FROM {SCORED_PROBES} WHERE pred IS NOT NULL)"
SCORED_REQUESTS = score_rows(enrich_rows("score_requests", "requested_at"))
SCORED_FEED = score_rows(enrich_rows(filter_valid("rating_feed")))
NEW_RATINGS = f"(SELECT {RATING} FROM {filter_valid('rating_feed')} EXCEPT SELECT {RATING} FROM ratings)"

OUTER_SPLIT = f"(SELECT *, NOT (drawn AND covered) AS is_train FROM {held_out(TRAINING, '1:outer', 10)})"
INNER_SAMPLE = held_out(f"(FROM {OUTER_SPLIT} WHERE is_train)", "1:inner", 50)
INNER_SPLIT = f"(SELECT *, NOT drawn AS is_train FROM {INNER_SAMPLE} WHERE covered)"
