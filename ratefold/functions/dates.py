"""UTC date expressions. They use day arithmetic, so the session time zone does not affect them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def extract_date_parts(ts_col: str = "ts") -> dict[str, Column]:
    """Derive `rating_year` and `rating_month` from epoch seconds, for use with `withColumns`."""
    utc_date = to_utc_date(F.col(ts_col))
    return {"rating_year": F.year(utc_date), "rating_month": F.month(utc_date)}


def movie_age(year_col: str = "rating_year") -> Column:
    """Return calendar years since `release_year`; negative if the rating predates the release."""
    return F.col(year_col) - F.col("release_year")
