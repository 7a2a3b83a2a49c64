"""The six IMDb snapshot datasets and the lists normalized from them.

Column order is the file order and the hash order.  Widths are the column
sizes of the target tables: ``VARCHAR(n)`` limits count characters and
``TEXT`` columns hold at most 65,535 UTF-8 bytes.
"""

from __future__ import annotations

from .spec import ListSpec, TableSpec

TEXT_BYTES = 65535

NAME_BASICS = TableSpec(
    name="name_basics",
    columns=("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
    key=("nconst",),
    widths={"nconst": 12, "primaryName": 255, "birthYear": 10, "deathYear": 10, "primaryProfession": 255},
    byte_widths={"knownForTitles": TEXT_BYTES},
    dataset="name.basics",
)

TITLE_BASICS = TableSpec(
    name="title_basics",
    columns=("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
             "runtimeMinutes", "genres"),
    key=("tconst",),
    widths={"tconst": 12, "titleType": 32, "primaryTitle": 1024, "originalTitle": 1024, "isAdult": 4,
            "startYear": 10, "endYear": 10, "runtimeMinutes": 10, "genres": 255},
    dataset="title.basics",
)

TITLE_CREW = TableSpec(
    name="title_crew",
    columns=("tconst", "directors", "writers"),
    key=("tconst",),
    widths={"tconst": 12},
    byte_widths={"directors": TEXT_BYTES, "writers": TEXT_BYTES},
    dataset="title.crew",
)

TITLE_EPISODE = TableSpec(
    name="title_episode",
    columns=("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
    key=("tconst",),
    widths={"tconst": 12, "parentTconst": 12, "seasonNumber": 10, "episodeNumber": 10},
    dataset="title.episode",
)

TITLE_PRINCIPALS = TableSpec(
    name="title_principals",
    columns=("tconst", "ordering", "nconst", "category", "job", "characters"),
    key=("tconst", "ordering"),
    widths={"tconst": 12, "ordering": 10, "nconst": 12, "category": 64},
    byte_widths={"job": TEXT_BYTES, "characters": TEXT_BYTES},
    dataset="title.principals",
)

TITLE_RATINGS = TableSpec(
    name="title_ratings",
    columns=("tconst", "averageRating", "numVotes"),
    key=("tconst",),
    widths={"tconst": 12, "averageRating": 8, "numVotes": 16},
    dataset="title.ratings",
)

SNAPSHOT_TABLES: tuple[TableSpec, ...] = (
    NAME_BASICS, TITLE_BASICS, TITLE_CREW, TITLE_EPISODE, TITLE_PRINCIPALS, TITLE_RATINGS,
)

TABLES_BY_NAME = {t.name: t for t in SNAPSHOT_TABLES}
TABLES_BY_DATASET = {t.dataset: t for t in SNAPSHOT_TABLES}

# Genres: the first three places of title_basics.genres, matched ignoring case and accents.
GENRES = ListSpec(
    table="title_basics", owner="tconst", column="genres", bridge="title_genres", token_column="genre",
    dimension="genres", id_column="genre_id", name_column="genre_name", max_tokens=3,
)

# The same dimension built from every place of the list.
GENRES_ALL_TOKENS = ListSpec(
    table="title_basics", owner="tconst", column="genres", bridge="title_genres_all_tokens", token_column="genre",
    dimension="genres_all_tokens", id_column="genre_id", name_column="genre_name", max_tokens=None,
)

PROFESSIONS = ListSpec(
    table="name_basics", owner="nconst", column="primaryProfession", bridge="name_professions", token_column="profession",
    dimension="professions", id_column="profession_id", name_column="profession_name", max_tokens=None,
)

# Person and title lists: the bridge holds the referenced keys as binary strings.
DIRECTORS = ListSpec(table="title_crew", owner="tconst", column="directors", bridge="title_directors",
                     token_column="nconst", collation=None)
WRITERS = ListSpec(table="title_crew", owner="tconst", column="writers", bridge="title_writers",
                   token_column="nconst", collation=None)
KNOWN_FOR = ListSpec(table="name_basics", owner="nconst", column="knownForTitles", bridge="name_known_for",
                     token_column="tconst", collation=None)

DEFAULT_LISTS: tuple[ListSpec, ...] = (GENRES,)


def spec_for_dataset(dataset: str) -> TableSpec:
    """The table fed by a snapshot file base name; unknown names raise ``KeyError``."""
    return TABLES_BY_DATASET[dataset]
