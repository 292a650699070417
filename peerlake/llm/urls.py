"""URL filters from listed rules and a learnt tree of path templates, in built-in functions only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.documents import lower_ascii, materialize_step
from peerlake.operators.frames import union_by_name
from peerlake.operators.joins import salted_lookup
from peerlake.sources.scratch import materialize_with_cleanup

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Parts of a path that are variable by their form alone: hashes and UUIDs, then numbers.
_SEGMENT_PLACEHOLDERS = {"[0-9A-Fa-f][0-9A-Fa-f-]{15,}": "{id}", "[0-9]+": "{n}"}
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    # Segments with fewer pages than this are one variable, if a node has `min_variants` of them.
    min_pages: int = 3
    min_variants: int = 5
    # Branches with this many labels are sorted into bands by their rate of bad pages. Those of a
    # band merge, unless their rate lies over `max_deviations` standard errors from the band's.
    min_labels: int = 5
    bands: int = 3
    max_deviations: float = 2.0
    # How many labels the rate of the host weighs in a template's, and the corpus's in a host's.
    smoothing: float = 5.0
    # The smoothed share of bad pages from which a template is blocked.
    block_purity: float = 0.7


def url_host(url: Column | str) -> Column:
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each row's `url`. `is_bad` labels some rows and is null for the others.

    The longest rule that fits decides; of equal ones, the first listed. Without one, the page is
    blocked if the labelled pages of its path template, after smoothing, are mostly bad.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `bad_purity` for each row,
    repeated or not. A url that is null or lacks `://` has an empty host and path. A template
    without labels gets the rate of its host, and a host without labels is never blocked by the
    tree.
    """
    shape = url_path("url")
    for form, wildcard in _SEGMENT_PLACEHOLDERS.items():
        shape = F.regexp_replace(shape, form, wildcard)
    rule = _match_longest_rule(rules)
    learnt = F.when(F.col("bad_purity") >= settings.block_purity, "block").otherwise(
        "allow"
    )

    def judge() -> DataFrame:
        parsed = materialize_step(
            pages.select(
                "page_id",
                url_host("url").alias("host"),
                url_path("url").alias("path"),
                shape.alias("shape"),
                is_bad.cast("boolean").alias("is_bad"),
            )
        )
        shapes = parsed.groupBy("host", "shape").agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        templates = _with_purity(
            _build_pattern_tree(shapes, settings), settings.smoothing
        )
        return salted_lookup(parsed, templates, ["host", "shape"]).select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], learnt).alias("verdict"),
            "template",
            "bad_purity",
        )

    return materialize_with_cleanup(pages.sparkSession, judge)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    choices = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        named = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        choices.append(F.when(on_host & F.col("path").startswith(path), named))
    return F.coalesce(
        *choices, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_pattern_tree(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Give each shape its `template`. A host has one tree for each number of segments.

    All trees are generalised together, from the root down, because merging two branches pools their
    children. Levels at which no tree forks are skipped, and finished shapes are not read again.
    """
    growing = materialize_step(shapes.withColumn("segments", F.split("shape", "/")))
    finished, level = [], 0
    while (level := _find_next_branch_level(growing, level)) is not None:
        finished.append(growing.where(F.size("segments") <= level))
        growing = materialize_step(
            _merge_branches(growing.where(F.size("segments") > level), level, settings)
        )
        level += 1
    template = F.array_join("segments", "/").alias("template")
    return union_by_name([*finished, growing]).select(
        "host", "shape", template, *_COUNT_COLUMNS
    )


def _node_key(level: int) -> Column:
    return F.concat_ws("/", "host", F.size("segments"), F.slice("segments", 1, level))


def _find_next_branch_level(shapes: DataFrame, level: int) -> int | None:
    """The first level, from this one on, at which the shapes below some node differ."""
    extremes = shapes.groupBy(_node_key(level)).agg(
        F.min("segments").alias("least"), F.max("segments").alias("greatest")
    )
    fork = F.array_position(F.zip_with("least", "greatest", lambda a, b: a != b), True)
    return extremes.where(fork > 0).agg(F.min(fork) - 1).first()[0]


def _merge_branches(shapes: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Rename the segments of one level: variable ones to `*`, similar ones to a shared name."""
    placed = shapes.withColumns(
        {"node": _node_key(level), "segment": F.get("segments", level)}
    )
    rate = (F.col("bad") + 0.5) / (F.col("labelled") + 1)
    pool = F.when(F.col("pages") < settings.min_pages, -1).when(
        F.col("labelled") >= settings.min_labels, F.floor(rate * settings.bands)
    )
    branches = materialize_step(
        _sum_counts(placed, "node", "segment")
        .withColumn("pool", pool)
        .where("pool IS NOT NULL")
    )
    pools = branches.groupBy("node", "pool").agg(
        F.count("*").alias("branches"),
        F.try_divide(F.sum("bad"), F.sum("labelled")).alias("rate"),
        F.format_string("{%s,...}", F.min("segment")).alias("shared_name"),
    )
    is_variable = (F.col("pool") < 0) & (F.col("branches") >= settings.min_variants)
    is_similar = F.expr(
        "pool >= 0 AND branches > 1 AND abs(bad - labelled * rate)"
        f" <= {settings.max_deviations} * sqrt(labelled * rate * (1 - rate))"
    )
    merged = (
        F.when(is_variable, "*").when(is_similar, F.col("shared_name")).alias("merged")
    )
    names = salted_lookup(branches, pools, ["node", "pool"]).select(
        "node", "segment", merged
    )
    segments = F.transform(
        "segments",
        lambda old, place: F.coalesce(F.when(place == level, F.col("merged")), old),
    )
    renamed = salted_lookup(placed, names, ["node", "segment"], "left")
    return renamed.withColumn("segments", segments).select(*shapes.columns)


def _with_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Each shape with its template's `bad_purity`, which is null on a host without labels."""

    def smoothed(prior: Column | float) -> Column:
        return F.try_divide(
            F.col("bad") + smoothing * prior, F.col("labelled") + smoothing
        )

    templates = materialize_step(_sum_counts(shapes, "host", "template"))
    overall = (
        templates.selectExpr("(sum(bad) + 0.5D) / (sum(labelled) + 1)").first()[0]
        or 0.0
    )
    hosts = _sum_counts(templates, "host").where("labelled > 0")
    host_rates = hosts.select("host", smoothed(overall).alias("host_rate"))
    purities = salted_lookup(templates, host_rates, "host", "left").select(
        "host", "template", smoothed(F.col("host_rate")).alias("bad_purity")
    )
    return salted_lookup(shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"])


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(count).alias(count) for count in _COUNT_COLUMNS]
    )
