"""The yearly refresh: refit a saved model on new ratings and a corrected catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.models.additive import AdditiveModel
from ratefold.operators.materialize import stage
from ratefold.plans.maintenance import apply_catalog_edits
from ratefold.plans.outputs import Outputs
from ratefold.plans.production import ProductionFit
from ratefold.sources.tables import Tables

FITTED_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def refresh_model(
    old_model: AdditiveModel, tables: Tables, outputs: Outputs
) -> DataFrame:
    """Write the corrected `catalog` and refitted `model`, then write and return `effect_changes`.

    The new model reuses the old penalty and is trained on the log plus the feed, deduplicated by
    event id. Historical ratings also take their genres and years from the corrected catalogue. The
    old model is never modified, so a refresh can be interrupted at any point and rerun.
    """
    edits = tables.read("movie_edits")
    catalog = outputs.write(
        "catalog", lambda: apply_catalog_edits(tables.movies, edits)
    )
    events = stage(
        tables.read("rating_feed").dropDuplicates(["event_id"]).select(*FITTED_COLUMNS)
    )
    ratings = tables.ratings.select(*FITTED_COLUMNS).union(events.rows)
    ProductionFit(ratings, catalog, old_model.penalty).model.save(outputs.path("model"))
    events.release()
    new_model = AdditiveModel.load(outputs.spark, outputs.path("model"))
    return outputs.write("effect_changes", lambda: effect_changes(old_model, new_model))


def effect_changes(old_model: AdditiveModel, new_model: AdditiveModel) -> DataFrame:
    """Compare the means and effects of two models. A missing level has count 0 and null effect."""
    old_summary = old_model.summary().toDF("factor", "level", "n_old", "effect_old")
    new_summary = new_model.summary().toDF("factor", "level", "n_new", "effect_new")
    return (
        old_summary.unionByName(new_summary, allowMissingColumns=True)
        .groupBy("factor", "level")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_old", "effect_old", "n_new", "effect_new")
            )
        )
        .fillna(0, ["n_old", "n_new"])
    )
