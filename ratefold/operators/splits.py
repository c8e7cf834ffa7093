"""Train/test splits that only evaluate a model on users and movies seen in training."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.operators.lookup import fits_broadcast, lookup_each
from ratefold.operators.materialize import Measured, checkpoint, stage
from ratefold.operators.sampling import Pool, stage_sampling_pool, stratified_draw

# Hold out 10% of the ratings for the final test, and 20% of the remainder for tuning.
HOLDOUT_SHARE, HOLDOUT_SEED = 0.1, 1
VALIDATION_SHARE, VALIDATION_SEED = 0.2, 2


class Split:
    """A stratified split. A sampled row is *cold-start* if one of its ids has no unsampled row."""

    def __init__(
        self,
        rows: DataFrame | Pool,
        fraction: float,
        seed: int,
        entity_columns: Sequence[str] = ("user_id", "movie_id"),
        label: str = "rating",
        id_column: str = "rating_id",
    ):
        self._rows = Pool.of(rows, label).rows
        _, self._drawn, self._rest = stratified_draw(
            rows, fraction, seed, label, id_column
        )
        self._flags = {entity: f"_cold_{entity}" for entity in entity_columns}

    @classmethod
    def for_holdout(cls, ratings: DataFrame | Pool) -> "Split":
        return cls(ratings, HOLDOUT_SHARE, HOLDOUT_SEED)

    @classmethod
    def for_validation(cls, dev: DataFrame | Pool) -> "Split":
        return cls(dev, VALIDATION_SHARE, VALIDATION_SEED)

    def rest(self) -> DataFrame:
        """Return the unsampled rows."""
        return self._rest.rows

    def testable(self) -> DataFrame:
        """Return the sampled rows without cold-start rows, staged if the anti join shuffles."""
        return self._rereadable(
            lookup_each(self._rows.where(self._drawn), self._cold_ids, "left_anti")
        )

    def rest_and_cold(self) -> Pool:
        """Return all rows not in `testable`, with the label counts needed to sample from them.

        The cold-start rows are staged, so reading the result requires no join.
        """
        cold_start_df = self._sample().where("_is_cold").drop("_is_cold")
        return self._rest.union(
            stage_sampling_pool(cold_start_df.hint("rebalance"), self._rest.label)
        )

    def labelled(
        self, train_name: str, test_name: str, cold: str, reread: bool = False
    ) -> DataFrame:
        """Return all rows with `split` set to one of the three names. Only sampled rows are joined.

        If `reread` is set and the join requires a shuffle, the sampled rows are staged for reuse.
        """
        split_name = F.when(F.col("_is_cold"), cold).otherwise(test_name)
        sampled_df = self._sample().withColumn("split", split_name).drop("_is_cold")
        unsampled_df = self.rest().withColumn("split", F.lit(train_name))
        return unsampled_df.unionByName(
            self._rereadable(sampled_df) if reread else sampled_df
        )

    def _rereadable(self, joined_df: DataFrame) -> DataFrame:
        return (
            joined_df
            if all(map(fits_broadcast, self._cold_ids.values()))
            else stage(joined_df).rows
        )

    def _sample(self) -> DataFrame:
        flag_columns = self._flags.values()
        flagged_df = lookup_each(self._rows.where(self._drawn), self._cold_ids)
        return flagged_df.withColumn(
            "_is_cold", F.coalesce(*flag_columns, F.lit(False))
        ).drop(*flag_columns)

    @cached_property
    def _cold_ids(self) -> dict[str, Measured]:
        """The ids that occur only in sampled rows, per entity column, computed in a single pass."""
        flag_columns = self._flags
        per_id_df = (
            self._rows.select(*flag_columns, self._drawn.alias("drawn"))
            .groupingSets([[entity] for entity in flag_columns], *flag_columns)
            .agg(
                F.expr("bool_and(drawn) AS only_drawn"),
                *(
                    F.expr(f"grouping({entity}) = 0 AS {flag}")
                    for entity, flag in flag_columns.items()
                ),
            )
        )
        cold_ids = checkpoint(per_id_df.where("only_drawn"))
        return {
            entity: cold_ids.view(cold_ids.rows.where(flag).select(entity, flag))
            for entity, flag in flag_columns.items()
        }


def holdout_split(ratings: DataFrame | Pool) -> DataFrame:
    """Label rows 'dev' or 'holdout'. Cold-start rows are reassigned to 'dev'."""
    return Split.for_holdout(ratings).labelled("dev", "holdout", cold="dev")


def validation_split(dev: DataFrame | Pool) -> DataFrame:
    """Label rows 'train' or 'validation'. Cold-start rows are labelled 'dropped'."""
    return Split.for_validation(dev).labelled("train", "validation", cold="dropped")


def with_unseen_flags(
    rows: DataFrame, seen_df: DataFrame, flag_columns: Mapping[str, str]
) -> DataFrame:
    """For each entity column in `flag_columns`, add a flag marking ids absent from `seen_df`."""
    seen_ids = {
        entity: checkpoint(
            seen_df.select(entity).distinct().withColumn(flag, F.lit(False))
        )
        for entity, flag in flag_columns.items()
    }
    return lookup_each(rows, seen_ids).fillna(True, list(flag_columns.values()))
