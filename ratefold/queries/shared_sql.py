"""Shared common table expressions (CTEs) used to build the DuckDB reference queries.

They favour readability over performance, using window functions, self-joins and one fit per model.
"""

FACTOR_COLUMNS = {
    "movie_id": "b_i",
    "user_id": "b_u",
    "genres": "b_g",
    "years_difference": "b_yd",
    "release_year": "b_rl",
}
RMSE = "sqrt(avg((rating - pred) ^ 2))"
N_UNSEEN = " + ".join(f"({effect} IS NULL)::INT" for effect in FACTOR_COLUMNS.values())


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into a single query."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


def rank_subquery(
    query: str, sort_key: str, tiebreaker: str, partition: str = "NULL"
) -> str:
    """Add `rank` per partition by ascending `sort_key`, treating gaps up to 1e-9 as ties."""
    window = f"(PARTITION BY {partition} ORDER BY {sort_key})"
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY tier, {tiebreaker})::INT AS rank
    FROM (SELECT *, count(*) FILTER (gap > 1e-9) OVER {window} AS tier
          FROM (SELECT *, {sort_key} - lag({sort_key}) OVER {window} AS gap FROM ({query}))))"""


def features_cte(name: str, source: str) -> str:
    """Build a CTE that adds movie metadata and time features to `source`."""
    return f"""
{name} AS MATERIALIZED (
    SELECT r.*, c.title, c.genres, c.release_year,
           year(make_timestamp(ts * 1000000))::INT AS rating_year,
           month(make_timestamp(ts * 1000000))::INT AS rating_month,
           rating_year - c.release_year AS years_difference
    FROM {source} r LEFT JOIN catalog c USING (movie_id))"""


def stratified_sample_cte(
    name: str, source: str, seed: int, sample_divisor: int
) -> str:
    """Build CTEs that sample one in `sample_divisor` rows from each stratum of `source`.

    Adds `stratum`, `drawn` (the row was sampled) and `covered` (its user and its movie each
    appear in the unsampled rows).
    """
    return f"""
{name}_breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM {source}),
{name}_strata AS (
    SELECT *, CASE WHEN rating IS NOT NULL THEN
        greatest(1, (SELECT count(*) FROM {name}_breaks WHERE edge < rating))::INT END AS stratum
    FROM {source}),
{name}_drawn AS MATERIALIZED (
    SELECT *, stratum IS NOT NULL AND
        row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id), rating_id)
        <= ceil(count(*) OVER (PARTITION BY stratum) / {sample_divisor}) AS drawn
    FROM {name}_strata),
{name} AS MATERIALIZED (
    SELECT *,
        EXISTS (FROM {name}_drawn u WHERE NOT u.drawn AND u.user_id IS NOT DISTINCT FROM d.user_id)
        AND EXISTS (
            FROM {name}_drawn u WHERE NOT u.drawn AND u.movie_id IS NOT DISTINCT FROM d.movie_id
        ) AS covered
    FROM {name}_drawn d)"""


def fit(
    name: str, query: str, factors: dict[str, str] = FACTOR_COLUMNS, mu: str = ""
) -> str:
    """Build CTEs that fit one model per `variant` in `query`, using its `lam` as the penalty."""
    ctes = [f"""
{name}_rows AS MATERIALIZED ({query}),
{name}_mu AS MATERIALIZED (
    SELECT variant, count(*) AS n, {mu or "avg(rating)"} AS mu
    FROM {name}_rows WHERE rating IS NOT NULL GROUP BY variant),
{name}_0 AS MATERIALIZED (
    SELECT variant, lam, {", ".join(factors)}, rating - mu AS residual
    FROM {name}_rows JOIN {name}_mu USING (variant) WHERE rating IS NOT NULL)"""]
    for step, factor in enumerate(factors):
        ctes.append(f"""
{name}_{factor} AS MATERIALIZED (
    SELECT variant, {factor} AS level, count(*) AS n, sum(residual) / (lam + count(*)) AS effect
    FROM {name}_{step} GROUP BY variant, lam, {factor}),
{name}_{step + 1} AS MATERIALIZED (
    SELECT r.* REPLACE (residual - effect AS residual)
    FROM {name}_{step} r JOIN {name}_{factor} e
      ON e.variant = r.variant AND e.level IS NOT DISTINCT FROM r.{factor})""")
    return ",".join(ctes)


def score(
    name: str, model: str, query: str, factors: dict[str, str] = FACTOR_COLUMNS
) -> str:
    """Build a CTE that adds effects (null if unseen) and `pred` to `query`, per `variant`."""
    joins = "".join(
        f"""
    LEFT JOIN {model}_{factor} t_{effect}
      ON t_{effect}.variant = r.variant AND t_{effect}.level IS NOT DISTINCT FROM r.{factor}"""
        for factor, effect in factors.items()
    )
    return f"""
{name} AS MATERIALIZED (
    SELECT r.*, m.mu, {", ".join(f"t_{col}.effect AS {col}" for col in factors.values())},
           m.mu + {" + ".join(f"coalesce(t_{col}.effect, 0)" for col in factors.values())} AS pred
    FROM ({query}) r LEFT JOIN {model}_mu m ON m.variant = r.variant{joins})"""


def effects(model: str) -> str:
    """Build a SELECT of all effects of a fitted model, with levels cast to strings."""
    return " UNION ALL ".join(
        f"SELECT '{factor}' AS factor, level::VARCHAR AS level, n, effect FROM {model}_{factor}"
        for factor in FACTOR_COLUMNS
    )


def histogram_cte(query: str, group: str, bins: int) -> str:
    """Build the `binned` CTE: a histogram of column `x` in `query` for each group."""
    return f"""
points AS MATERIALIZED ({query}),
scales AS (
    SELECT {group}, min(x) AS lowest, max(x) AS highest,
           CASE WHEN highest - lowest >= 1e-9 THEN (highest - lowest) / {bins - 1} END AS width
    FROM points GROUP BY {group}),
placed AS (
    SELECT {group}, coalesce(ceil(x / width - 0.5 - 1e-8), 0)::BIGINT AS bin, count(*) AS n
    FROM points JOIN scales USING ({group}) GROUP BY ALL),
binned AS (
    SELECT {group}, bin, coalesce(bin * width, lowest) AS center, coalesce(n, 0) AS n
    FROM (SELECT {group}, unnest(range(min(bin), max(bin) + 1)) AS bin FROM placed GROUP BY {group})
    JOIN scales USING ({group}) LEFT JOIN placed USING ({group}, bin))"""


def _parse_integer_sql(field: str, data_type: str = "BIGINT") -> str:
    return f"""CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *')
                THEN try_cast({field} AS {data_type})::BIGINT END"""


TYPED_INPUT = """
log AS (FROM ratings),
listing AS (FROM movies)"""

TEXT_INPUT = rf"""
rating_fields AS MATERIALIZED (
    SELECT line, f, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS movie_id,
           CASE WHEN regexp_full_match(
                        f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(f[3] AS DOUBLE)) THEN try_cast(f[3] AS DOUBLE) END AS rating,
           {_parse_integer_sql("f[4]", "INT")} AS ts
    FROM (SELECT line, string_split(line, '::') AS f FROM rating_lines)),
movie_fields AS MATERIALIZED (
    SELECT line, f, {_parse_integer_sql("f[1]")} AS movie_id,
           nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM (SELECT line, string_split(line, '::') AS f FROM movie_lines)),
log AS MATERIALIZED (
    SELECT concat_ws('-', coalesce(user_id::VARCHAR, 'NA'), coalesce(movie_id::VARCHAR, 'NA'),
               coalesce(ts::VARCHAR, 'NA'), nullif(row_number() OVER (
                   PARTITION BY user_id, movie_id, ts ORDER BY rating NULLS LAST), 1)) AS rating_id,
           user_id, movie_id, rating, ts
    FROM rating_fields),
listing AS MATERIALIZED (
    SELECT movie_id, title, genres FROM movie_fields WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line) = 1)"""

FEATURES = rf"""
catalog AS MATERIALIZED (
    SELECT *, try_cast(regexp_extract(title, '\(([0-9]+)\)[[:space:]]*$', 1) AS INT) AS release_year
    FROM listing),
movie_pieces AS (
    SELECT DISTINCT movie_id, genre FROM listing, unnest(string_split(genres, '|')) pieces(genre)
    WHERE genre != ''),
movie_genres AS (FROM movie_pieces WHERE genre != '(no genres listed)'),
{features_cte("facts", "log")},
rated AS (FROM facts WHERE rating IS NOT NULL)"""

FACTS = f"{TYPED_INPUT},{FEATURES}"

HOLDOUT = f"""{stratified_sample_cte("first_draw", "facts", 1, 10)},
halves AS (
    SELECT * EXCLUDE (stratum, drawn, covered), if(drawn AND covered, 'holdout', 'dev') AS split
    FROM first_draw),
dev AS MATERIALIZED (SELECT * EXCLUDE (split) FROM halves WHERE split = 'dev'),
holdout AS (SELECT * EXCLUDE (split) FROM halves WHERE split = 'holdout')"""

SPLITS = f"""{HOLDOUT},{stratified_sample_cte("second_draw", "dev", 2, 5)},
parts AS (
    SELECT * EXCLUDE (stratum, drawn, covered),
           CASE WHEN NOT drawn THEN 'train' WHEN covered THEN 'validation'
                ELSE 'dropped' END AS split
    FROM second_draw),
train AS (FROM parts WHERE split = 'train'),
validation AS (FROM parts WHERE split = 'validation')"""

PRODUCTION = (
    f"""{FACTS},{fit("model", "SELECT *, 0 AS variant, 5 AS lam FROM facts")}"""
)

EVENTS = f"""
distinct_events AS (SELECT DISTINCT * FROM rating_feed),
{features_cte("events", "distinct_events")}"""

PENALTIES = "(SELECT range AS variant, range::DOUBLE AS lam FROM range(11))"

TUNING = f"""{SPLITS},
{fit("grid", f"FROM train, {PENALTIES}")},
{score("validated", "grid", f"FROM validation, {PENALTIES}")},
curve AS (
    SELECT p.lam, count(rating) AS n, {RMSE} AS rmse
    FROM {PENALTIES} p LEFT JOIN validated USING (variant) GROUP BY p.lam),
best AS MATERIALIZED (
    SELECT lam, rmse FROM curve
    WHERE coalesce(rmse <= (SELECT min(rmse) FROM curve) + 1e-12, true) ORDER BY lam LIMIT 1)"""

_TRAIN_MEAN = "(SELECT avg(rating) FROM train)"
FINAL = f"""{TUNING},
{fit("final", "SELECT dev.*, 0 AS variant, lam FROM dev, best", mu=_TRAIN_MEAN)},
{score("tested", "final", "SELECT *, 0 AS variant FROM holdout")}"""
