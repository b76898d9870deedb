"""Rule-based URL classification with a fallback to the host link graph, using only DataFrame operations.

Good hosts rarely link to bad ones. Trust therefore propagates from allowed hosts along outgoing links, and distrust
propagates from blocked hosts back along incoming links. Both are personalised PageRank, computed in the same passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    stack,
    struct,
    translate,
    when,
)

from spotgauge.operators.skew import (
    PARTS,
    SALT,
    LookupTable,
    replicate_per_salt,
    add_salt,
)
from spotgauge.settings import SLICE_ROWS
from spotgauge.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 5
# Each host has two nodes: one in the trust graph and one in the reversed distrust graph.
_NODE_KEY = ["host", "is_trust"]


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust propagation.

    A host is blocked if its distrust reaches `threshold` and exceeds its trust. An isolated seed scores 1. Iteration
    stops once all remaining steps could increase the total score by at most the fraction `tolerance`.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "Scores settle only with a damping below 1 and a tolerance above 0"
            )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_url_part(group_index: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group_index), lit(""))


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` with its `rule_verdict`. BLOCK wins ties."""
    no_match = lit(None).cast("struct<rule: string, rule_verdict: string>")
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(str(rule)).alias("rule"), lit(rule.verdict).alias("rule_verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    ]
    parsed = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return parsed.withColumn("best", coalesce(*matches, no_match)).select(
        *parsed.columns, "best.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct cross-host links (`host`, `target`) from the pages' `html`."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        _ascii_lower(_extract_url_part(1)).alias("host"),
        explode(targets).alias("target"),
    )
    return (
        links.withColumn("target", _ascii_lower(col("target")))
        .where("host NOT IN ('', target)")
        .distinct()
    )


def _materialize_with_mass(scores: DataFrame) -> tuple[DataFrame, float]:
    materialized = materialize(
        scores.observe(observation := Observation(), F.sum("score").alias("mass"))
    )
    return materialized, observation.get["mass"] or 0.0


def propagate_trust(
    seeds: DataFrame, links: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate seed scores (`host`, `trust`, `distrust`) over distinct links (`host`, `target`).

    In each iteration, a host's score is its seed plus `damping` times the contributions of its neighbours, each of
    which splits its score evenly across its edges. Scores are not normalized by the number of seeds, so thresholds are
    independent of graph size. Returns the same columns as `seeds`.
    """
    forward = links.select("host", lit(True).alias("is_trust"), "target")
    backward = links.select("target", lit(False), "host").toDF(*forward.columns)
    edges = materialize(forward.union(backward))
    # Salt the edges of high-degree hosts to avoid skew. The host's score is replicated for each salt.
    num_salts = ceil(col("degree") / SLICE_ROWS.of(links.sparkSession)).alias(PARTS)
    degrees = LookupTable.of(
        edges.groupBy(_NODE_KEY).agg(count("*").alias("degree")), _NODE_KEY
    )
    edges = materialize(
        add_salt(
            degrees.attach(edges, spread_by="target").select("*", num_salts), "target"
        )
    )

    unpivoted = stack(lit(2), lit(True), "trust", lit(False), "distrust").alias(
        "is_trust", "score"
    )
    initial = seeds.select("host", unpivoted).unionByName(
        degrees.facts.select(*_NODE_KEY, num_salts), allowMissingColumns=True
    )
    aggregates = [F.sum("score").alias("score"), F.max(PARTS).alias(PARTS)]
    initial, mass = _materialize_with_mass(initial.groupBy(_NODE_KEY).agg(*aggregates))
    # Each checkpoint interval adds at most this fraction of the mass added by the previous one.
    decay = config.damping**_CHECKPOINT_INTERVAL
    scores = initial
    residual = 0 if degrees.is_empty else mass
    while residual > config.tolerance * mass:
        for _ in range(_CHECKPOINT_INTERVAL):
            contrib = (config.damping * col("score") / col("degree")).alias("score")
            senders = replicate_per_salt(scores.where("score > 0"))
            messages = senders.join(edges, [*_NODE_KEY, SALT]).select(
                col("target").alias("host"), "is_trust", contrib
            )
            scores = (
                initial.unionByName(messages, allowMissingColumns=True)
                .groupBy(_NODE_KEY)
                .agg(*aggregates)
            )
        scores, new_mass = _materialize_with_mass(scores)
        residual = (new_mass - mass) * decay / (1 - decay)
        mass = new_mass

    def sum_scores(is_trust: bool) -> Column:
        # Round so that floating-point summation order cannot change a verdict.
        return F.round(
            coalesce(F.sum(when(col("is_trust") == is_trust, col("score"))), lit(0.0)),
            9,
        )

    return scores.groupBy("host").agg(
        sum_scores(True).alias("trust"), sum_scores(False).alias("distrust")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: PropagationConfig = PropagationConfig(),
    assumed_links: DataFrame | None = None,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust` for each input row.

    The verdict comes from the matching rule, falling back to the host's scores. A host's trust and distrust seeds are
    the fractions of its pages that rules allow and block, so a rule on one small directory does not block a whole site.
    Hosts that receive no score are allowed.

    A URL that is null or lacks `://` has an empty host and path, and yields no links. A null `html` also yields no
    links. Rows with a null or duplicate `page_id` are classified like any other.

    `assumed_links` (`host`, `target`) never affect these columns. If given, the verdict, trust and distrust are also
    computed with those links included, and added as columns prefixed with `assumed_`.
    """
    matched = materialize(match_rules(pages, rules))
    verdict_fractions = [
        avg(col("rule_verdict").eqNullSafe(verdict).cast("double")).alias(name)
        for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    ]
    seeds = matched.groupBy("host").agg(*verdict_fractions)
    links = materialize(extract_host_links(pages))

    def add_verdicts(df: DataFrame, graph: DataFrame, prefix: str) -> DataFrame:
        host_scores = propagate_trust(seeds, graph, config).toDF(
            "host", f"{prefix}trust", f"{prefix}distrust"
        )
        trust, distrust = map(col, host_scores.columns[1:])
        graph_verdict = when(
            (distrust >= config.threshold) & (distrust > trust), BLOCK
        ).otherwise(ALLOW)
        scored = LookupTable.of(host_scores, ["host"]).attach(
            df, "left", spread_by="page_id"
        )
        verdict = coalesce("rule_verdict", graph_verdict).alias(f"{prefix}verdict")
        return scored.select(*df.columns, verdict, trust, distrust)

    verdicts = add_verdicts(matched, links, "")
    if assumed_links is not None:
        verdicts = add_verdicts(
            verdicts,
            materialize(links.unionByName(assumed_links).distinct()),
            "assumed_",
        )
    return verdicts.drop("rule_verdict")
