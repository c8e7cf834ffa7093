"""DuckDB SQL equivalents of the queries in `experiments`."""

from ratefold.queries.shared_sql import (
    FACTOR_COLUMNS,
    FACTS,
    FINAL,
    HOLDOUT,
    PENALTIES,
    RMSE,
    SPLITS,
    TUNING,
    effects,
    fit,
    histogram_cte,
    score,
    build_query,
)

_MODEL_NAMES = ["Average", "Movie", "User", "Genre", "Year difference", "release year"]
_PREDICTION_TERMS = [
    "mu",
    *(f"coalesce({effect}, 0)" for effect in FACTOR_COLUMNS.values()),
]
_NESTED_MODEL_SELECTS = " UNION ALL ".join(f"""
    SELECT {k} AS iteration, '{" + ".join(_MODEL_NAMES[: k + 1])}' AS factors, count(*) AS n,
           sqrt(avg((rating - ({" + ".join(_PREDICTION_TERMS[: k + 1])})) ^ 2)) AS rmse
    FROM plainly_scored""" for k in range(len(_PREDICTION_TERMS)))
NESTED_MODELS = f"""{fit("plain", "SELECT *, 0 AS variant, 0 AS lam FROM train")},
{score("plainly_scored", "plain", "SELECT *, 0 AS variant FROM validation")},
ladder AS ({_NESTED_MODEL_SELECTS})"""

ALL_RESULTS = f"""
SELECT iteration, factors, rmse FROM ladder
UNION ALL SELECT 6, 'Same as iteration 5 but regularized', rmse FROM best
UNION ALL SELECT 7, 'Same as iteration 6 but tested on the hold-out set', {RMSE} FROM tested"""


def _nested_model_error_sql(iteration: int) -> str:
    select = f"SELECT n, rmse FROM ladder WHERE iteration = {iteration}"
    return build_query(FACTS, SPLITS, NESTED_MODELS, select)


def _ablation_sql() -> str:
    variants = {"full": FACTOR_COLUMNS}
    for excluded in FACTOR_COLUMNS:
        variants[f"without_{excluded}"] = {
            f: b for f, b in FACTOR_COLUMNS.items() if f != excluded
        }
    for extra in ("rating_year", "rating_month"):
        variants[f"with_{extra}"] = {**FACTOR_COLUMNS, extra: "b_extra"}
    ctes, error_selects = [], []
    validation_sql = "SELECT *, 0 AS variant FROM validation"
    for name, factors in variants.items():
        ctes.append(
            fit(f"m_{name}", "SELECT *, 0 AS variant, 5 AS lam FROM train", factors)
        )
        ctes.append(score(f"s_{name}", f"m_{name}", validation_sql, factors))
        error_selects.append(
            f"SELECT '{name}' AS variant, {RMSE} AS rmse FROM s_{name}"
        )
    return build_query(
        FACTS,
        SPLITS,
        *ctes,
        f"\nerrors AS MATERIALIZED ({' UNION ALL '.join(error_selects)})",
        """
SELECT *, rmse - (SELECT rmse FROM errors WHERE variant = 'full') AS rmse_change FROM errors""",
    )


UNPENALISED_EFFECTS = build_query(FACTS, SPLITS, NESTED_MODELS, effects("plain"))

EFFECT_HISTOGRAMS = build_query(
    FACTS,
    SPLITS,
    NESTED_MODELS,
    histogram_cte(
        f"SELECT factor, effect AS x FROM ({effects('plain')})", "factor", 30
    ),
    "FROM binned",
)

NESTED_MODEL_ERRORS = build_query(FACTS, SPLITS, NESTED_MODELS, "FROM ladder")

MEAN_ONLY_ERROR = _nested_model_error_sql(0)
ERROR_UP_TO_MOVIE = _nested_model_error_sql(1)
ERROR_UP_TO_USER = _nested_model_error_sql(2)
ERROR_UP_TO_GENRES = _nested_model_error_sql(3)
ERROR_UP_TO_AGE = _nested_model_error_sql(4)
ERROR_UP_TO_RELEASE_YEAR = _nested_model_error_sql(5)

PENALTY_CURVE = build_query(
    FACTS, TUNING, "SELECT *, lam = (SELECT lam FROM best) AS is_best FROM curve"
)

BEST_PENALTY = build_query(FACTS, TUNING, "FROM best")

FINAL_RESULT = build_query(
    FACTS,
    FINAL,
    f"""
SELECT (SELECT lam FROM best) AS lam, (SELECT avg(rating) FROM train) AS mu,
       (SELECT rmse FROM best) AS validation_rmse, count(*) AS n, {RMSE} AS rmse
FROM tested""",
)

LEADERBOARD = build_query(FACTS, FINAL, NESTED_MODELS, ALL_RESULTS)

_NESTED_ERRORS = "".join(f"""
    SELECT {k} AS iteration, rating_id, user_id, rating - ({" + ".join(_PREDICTION_TERMS[: k + 1])}) AS error
    FROM plainly_scored UNION ALL""" for k in range(len(_PREDICTION_TERMS)))
GAIN_INTERVALS = build_query(
    FACTS,
    TUNING,
    NESTED_MODELS,
    f"""
errors AS MATERIALIZED ({_NESTED_ERRORS}
    SELECT 6, rating_id, user_id, rating - pred FROM validated WHERE lam = (SELECT lam FROM best)),
gains AS (
    SELECT b.iteration, b.user_id, a.error ^ 2 - b.error ^ 2 AS gain,
           avg(gain) OVER (PARTITION BY b.iteration) AS mean_gain
    FROM errors a JOIN errors b ON a.rating_id = b.rating_id AND a.iteration + 1 = b.iteration),
users AS (
    SELECT iteration, mean_gain, count(*) AS n_rows, sum(gain - mean_gain) AS excess
    FROM gains GROUP BY iteration, mean_gain, user_id)""",
    """
SELECT iteration::INT AS iteration, coalesce(sum(n_rows), 0)::BIGINT AS n,
       count(n_rows) AS n_users, any_value(mean_gain) AS mse_gain,
       if(n_users > 1, sqrt(sum(excess ^ 2) * n_users / (n_users - 1)) / n, NULL) AS se,
       mse_gain - 1.96 * se AS lower, mse_gain + 1.96 * se AS upper
FROM range(1, 7) steps(iteration) LEFT JOIN users USING (iteration) GROUP BY iteration""",
)

HOLDOUT_PREDICTIONS = build_query(
    FACTS,
    FINAL,
    f"""
SELECT rating_id, user_id, movie_id, rating,
       {", ".join(f"coalesce({b}, 0) AS {b}" for b in FACTOR_COLUMNS.values())}, pred
FROM tested""",
)

HOLDOUT_ERRORS = build_query(
    FACTS,
    FINAL,
    "SELECT rating_id, rating - pred AS error, error ^ 2 AS squared_error FROM tested",
)

ERRORS_BY_UNSEEN_POLICY = build_query(
    FACTS,
    SPLITS,
    NESTED_MODELS,
    f"""
SELECT 'zero' AS policy, count(*) AS n, 0::BIGINT AS n_unscored, {RMSE} AS rmse, rmse AS rmse_scored
FROM plainly_scored
UNION ALL
SELECT 'null', count(*), count(*) - count(pred), if(count(*) = count(pred), {RMSE}, NULL), {RMSE}
FROM (SELECT rating, mu + b_i + b_u + b_g + b_yd + b_rl AS pred FROM plainly_scored)""",
)

ERRORS_BY_MOVIE_SUPPORT = build_query(
    FACTS,
    TUNING,
    """
SELECT coalesce(10 ^ floor(log10(m.n)), 0)::BIGINT AS min_support,
       count(*) FILTER (v.lam = 0) AS n,
       sqrt(avg((rating - pred) ^ 2) FILTER (v.lam = 0)) AS rmse_plain,
       sqrt(avg((rating - pred) ^ 2) FILTER (v.lam = (SELECT lam FROM best))) AS rmse_shrunken
FROM validated v
LEFT JOIN grid_movie_id m ON m.variant = v.variant AND m.level IS NOT DISTINCT FROM v.movie_id
GROUP BY min_support""",
)

FACTOR_ABLATION = _ablation_sql()

CROSS_VALIDATED_PENALTIES = build_query(
    FACTS,
    HOLDOUT,
    f"""
folded AS (
    SELECT *, ('0x' || left(md5('3:' || rating_id), 8))::BIGINT % 5 AS fold
    FROM dev WHERE rating IS NOT NULL),
trials AS (
    SELECT range AS left_out, lam, 11 * range + variant AS variant FROM range(5), {PENALTIES})""",
    fit("model", "FROM folded JOIN trials ON fold != left_out"),
    score("scored", "model", "FROM folded JOIN trials ON fold = left_out"),
    f"""
errors AS (
    SELECT lam, {RMSE} AS rmse FROM scored WHERE b_i + b_u IS NOT NULL GROUP BY lam, fold),
means AS (
    SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM {PENALTIES} LEFT JOIN errors USING (lam) GROUP BY lam)""",
    """
SELECT *, lam = (SELECT coalesce(min(lam), 0) FROM means
                 WHERE mean_rmse <= (SELECT min(mean_rmse) FROM means) + 1e-12) AS is_best
FROM means""",
)

YEARLY_BACKTEST = build_query(
    FACTS,
    "\nrefits AS (SELECT DISTINCT rating_year AS variant, 5 AS lam FROM rated)",
    fit("model", "FROM rated JOIN refits ON rating_year < variant"),
    score("scored", "model", "SELECT *, rating_year AS variant FROM rated"),
    f"""
SELECT rating_year, any_value(m.n) AS n_fitted, count(*) AS n_scored,
       count(*) - count(b_i + b_u) AS n_cold, {RMSE} AS rmse
FROM scored JOIN model_mu m USING (variant) GROUP BY rating_year""",
)
