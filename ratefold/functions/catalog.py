"""Column expressions for parsing movie titles and pipe-delimited genre strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the catalogue uses for a movie with no genres.
NO_GENRE = "(no genres listed)"

# A genre that tends to be rated highly, and one that tends to be rated poorly.
CONTRASTING_GENRES = ("Film-Noir", "Horror")

_TRAILING_YEAR = r"\(([0-9]+)\)\s*\z"


def release_year(title_col: str = "title") -> Column:
    """Extract the year from the title's trailing parentheses, or null if there is none."""
    digits = F.regexp_extract(title_col, _TRAILING_YEAR, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def genre_list(genres_col: str = "genres") -> Column:
    """Split the genre string, preserving order, duplicates and empty entries."""
    return F.split(genres_col, r"\|")


def parse_genres(genres_col: str = "genres") -> Column:
    """Return the distinct non-empty genres, compared exactly and including `NO_GENRE`."""
    return F.array_except(genre_list(genres_col), F.lit([""]))


def parse_named_genres(genres_col: str = "genres") -> Column:
    """Return the distinct non-empty genres, excluding `NO_GENRE`."""
    return F.array_except(genre_list(genres_col), F.lit(["", NO_GENRE]))


def genre_presence_columns(
    genre_names: Sequence[str] = CONTRASTING_GENRES, genres_col: str = "genres"
) -> dict[str, Column]:
    """Build `genre_1`, `genre_2`, ...: 'X' if the string contains X, else 'No X'; null if null."""
    genres = F.col(genres_col)
    return {
        f"genre_{index}": F.when(genres.contains(name), name).when(
            genres.isNotNull(), f"No {name}"
        )
        for index, name in enumerate(genre_names, start=1)
    }
