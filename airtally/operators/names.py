"""City name maintenance: spelling variants, fuzzy alias suggestions and alias chain resolution."""

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, project
from airtally.operators.lineage import checkpoint, checkpoint_with_metrics
from airtally.operators.standardize import apply_aliases, normalize_labels
from airtally.session import broadcast_limit

# A name of length n has about n^2 / 2 deletion variants, so longer names use segment keys instead.
LONGEST_SHORTENED = 128


def city_spellings(
    raw: DataFrame, aliases: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count rows and raw spellings per standardized city, and flag whether it is in ``locations``."""
    spellings = derive(aggregate(raw, "city", n="count(*)"), spelling="city")
    standardized = apply_aliases(normalize_labels(spellings), aliases)
    cities = aggregate(
        standardized.filter("city IS NOT NULL"),
        "city",
        n_rows="sum(n)",
        n_spellings="count(*)",
        top_spelling="min(struct(-n, spelling)).spelling",
    )
    joined = cities.join(project(locations, "city", is_listed="true"), "city", "left")
    return derive(joined, is_listed="is_listed IS NOT NULL")


def suggest_aliases(
    unknown_cities: DataFrame, locations: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest location within ``max_edits`` for each unknown city, breaking ties by name.

    Two names at edit distance k become equal after at most k deletions from each, so joining on
    deletion variants finds every match without a cross join. Unlike n-grams, these keys do not
    create candidate pairs for the many names that only share a prefix or suffix.
    """
    unknown_cities = checkpoint(unknown_cities)
    known_keys = _blocking_keys(
        project(locations, candidate="city"), "candidate", max_edits, slack=0
    )
    # The planner cannot estimate the number of keys per name, so measure their size to pick a join hint.
    unknown_keys, metrics = checkpoint_with_metrics(
        _blocking_keys(unknown_cities, "city", max_edits, slack=max_edits),
        n_bytes="coalesce(sum(octet_length(city) + 32), 0)",
    )
    strategy = (
        "broadcast"
        if metrics["n_bytes"] <= broadcast_limit(unknown_keys.sparkSession)
        else "merge"
    )
    pairs = known_keys.join(unknown_keys.hint(strategy), "form")
    scored = derive(pairs, edits=f"levenshtein(city, candidate, {max_edits})").filter(
        "edits >= 0"
    )
    best_matches = aggregate(
        scored,
        "city",
        suggested_city="min(struct(edits, candidate)).candidate",
        edit_distance="min(edits)",
    )
    return unknown_cities.join(best_matches, "city", "left")


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to its final name, or flag it as ``cyclic`` if its chain never terminates.

    Uses pointer jumping: each iteration extends every unresolved path with the path starting at its
    endpoint, doubling its length. If an iteration resolves no paths, only cyclic ones remain.
    """
    renames = aliases.filter("alias <> city")
    initial_paths = project(
        aliases.join(project(renames, city="alias", renamed="true"), "city", "left"),
        "alias",
        "city",
        hops="bigint(alias <> city)",
        done="renamed IS NULL",
    )
    paths, metrics = checkpoint_with_metrics(
        initial_paths, unfinished="count_if(NOT done)"
    )
    prev_unfinished = None
    while metrics["unfinished"] not in (0, prev_unfinished):
        prev_unfinished = metrics["unfinished"]
        paths, metrics = checkpoint_with_metrics(
            _extend_alias_paths(paths), unfinished="count_if(NOT done)"
        )
    return project(
        paths,
        "alias",
        final_city="IF(done, city, NULL)",
        hops="IF(done, int(hops), NULL)",
        cyclic="NOT done",
    )


def _extend_alias_paths(paths: DataFrame) -> DataFrame:
    next_paths = project(
        paths, city="alias", further="city", more_hops="hops", arrives="done"
    )
    extended = paths.filter("NOT done").join(next_paths, "city")
    return paths.filter("done").union(
        project(
            extended, "alias", city="further", hops="hops + more_hops", done="arrives"
        )
    )


def _blocking_keys(df: DataFrame, column: str, max_edits: int, slack: int) -> DataFrame:
    """Generate blocking keys to match each name to known names within ``slack`` of its length."""
    short_names = df.filter(f"length({column}) <= {LONGEST_SHORTENED + slack}")
    long_names = df.filter(f"length({column}) > {LONGEST_SHORTENED - slack}")
    return _deletion_keys(short_names, column, max_edits).union(
        _segment_keys(long_names, column, max_edits + 1, slack)
    )


def _deletion_keys(df: DataFrame, column: str, max_deletions: int) -> DataFrame:
    """Generate a hash key for each distinct variant of a name with up to ``max_deletions`` deletions.

    Characters are deleted from right to left, and a ``cut`` of 0 is a no-op. In a run of identical
    characters, only the last is deleted.
    """
    variants = project(df, column, form=column, cut=f"length({column}) + 1")
    for _ in range(max_deletions):
        variants = derive(variants, cut="explode(sequence(0, greatest(cut - 1, 0)))")
        variants = variants.filter(
            "cut = 0 OR substring(form, cut, 1) <> substring(form, cut + 1, 1)"
        )
        variants = derive(
            variants, form="concat(left(form, cut - 1), substring(form, cut + 1))"
        )
    return project(variants, column, form="xxhash64(form)")


def _segment_keys(df: DataFrame, column: str, n_segments: int, slack: int) -> DataFrame:
    """Generate a hash key per candidate segment, varying name length and offset by up to ``slack``.

    With more segments than edits, at least one segment is guaranteed to be unchanged.
    """
    exploded = df.select(column)
    search_ranges = {
        "longer": (-slack, slack),
        "shift": (-slack, slack),
        "i": (0, n_segments - 1),
    }
    for name, (low, high) in search_ranges.items():
        exploded = derive(exploded, **{name: f"explode(sequence({low}, {high}))"})
    target_length = f"(length({column}) + longer)"
    start, end = (f"{i} * {target_length} DIV {n_segments}" for i in ("i", "(i + 1)"))
    segment = f"substring({column}, {start} + shift + 1, {end} - {start})"
    return project(exploded, column, form=f"xxhash64({target_length}, i, {segment})")
