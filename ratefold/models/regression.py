"""An MLlib regression on engineered features, used as a baseline for the additive model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.catalog import parse_genres
from ratefold.functions.statistics import to_sql_double
from ratefold.models.additive import DEFAULT_PENALTY
from ratefold.models.examples import Examples
from ratefold.operators.materialize import Measured, checkpoint
from ratefold.operators.matrix import USER_MOVIE_KEYS
from ratefold.operators.profile import totals_by

# (centre, scale) for each year feature. The arctangent transform is strictly monotonic but bounded,
# so it preserves order while preventing outliers such as mistyped years from dominating the fit.
YEAR_SCALES = {"release_year": (1990, 60), "years_difference": (10, 60)}
MAX_GENRE_VOCAB_SIZE = 2**31 - 1
NUMERIC_FEATURES = [
    *(f"{key}_{suffix}" for key in USER_MOVIE_KEYS for suffix in ("log_count", "lift")),
    *(f"{name}_{suffix}" for name in YEAR_SCALES for suffix in ("scaled", "missing")),
]


@dataclass(frozen=True)
class FeatureRegression:
    """Ridge regression on user and movie statistics, multi-hot genres, release year and age."""

    mu: float | None
    totals: Mapping[str, Measured]
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls, examples: Examples, regularization: float = 1e-3
    ) -> "FeatureRegression":
        mean = F.expr("sum(total) / sum(n)")
        totals = {
            key: checkpoint(totals_by(examples.rows, key), mu=mean)
            for key in USER_MOVIE_KEYS
        }
        mu = totals["movie_id"].metrics["mu"]
        if mu is None:
            return cls(None, totals, None)
        stages = [
            _fit_genre_vectorizer(examples),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, "genre_flags"], outputCol="features"
            ),
            LinearRegression(
                labelCol="rating", predictionCol="pred", regParam=regularization
            ),
        ]
        with examples.only(
            "user_id", "rating", "genres", *YEAR_SCALES
        ).placed() as blocked:
            train_df = _with_features(blocked, totals, mu, leave_out_own=True)
            return cls(mu, totals, Pipeline(stages=stages).fit(train_df))

    def predict(self, examples: Examples) -> DataFrame:
        """Add a `pred` column, which is null only if the training set was empty."""
        if self.pipeline is None:
            return examples.rows.withColumn("pred", F.lit(None).cast("double"))
        features_df = _with_features(
            examples, self.totals, self.mu, leave_out_own=False
        )
        return self.pipeline.transform(features_df).select(
            *examples.rows.columns, "pred"
        )


def _fit_genre_vectorizer(examples: Examples) -> Model:
    """Fit a vectorizer on the catalogue's genres. A dummy token keeps the vocabulary non-empty."""
    catalog_df = examples.levels.rows if examples.levels else examples.rows
    genres_df = catalog_df.select(F.explode(parse_genres())).distinct()
    genres_df = genres_df.union(examples.spark.range(1).select(F.lit("")))
    vectorizer = CountVectorizer(
        inputCol="genre_names", outputCol="genre_flags", vocabSize=MAX_GENRE_VOCAB_SIZE
    )
    return vectorizer.fit(genres_df.select(F.array("col").alias("genre_names")))


def _with_features(
    examples: Examples, totals: Mapping[str, Measured], mu: float, leave_out_own: bool
) -> DataFrame:
    """Add the regression feature columns.

    Set `leave_out_own` for training rows to use leave-one-out statistics and avoid target leakage.
    """
    excluded_n, excluded_sum = ("1", "rating") if leave_out_own else ("0", "0")
    features = {}
    for key in USER_MOVIE_KEYS:
        n = f"(coalesce({key}_n, 0) - {excluded_n})"
        residual_sum = (
            f"(coalesce({key}_total, 0) - {excluded_sum} - {n} * {to_sql_double(mu)})"
        )
        features[f"{key}_log_count"] = f"log1p({n})"
        features[f"{key}_lift"] = (
            f"{residual_sum} / ({n} + {to_sql_double(DEFAULT_PENALTY)})"
        )
    for name, (centre, scale) in YEAR_SCALES.items():
        features[f"{name}_scaled"] = (
            f"coalesce(atan((double({name}) - {centre}) / {scale}), 0D)"
        )
        features[f"{name}_missing"] = f"double({name} IS NULL)"

    stats = {
        key: t.view(t.rows.toDF(key, f"{key}_n", f"{key}_total"))
        for key, t in totals.items()
    }
    return (
        examples.joined(stats)
        .withColumns({name: F.expr(sql) for name, sql in features.items()})
        .withColumn("genre_names", F.coalesce(parse_genres(), F.array()))
    )
