"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark SQL functions.

Articles and auxiliary verbs are frequent in prose and rare in menus and advertising. Each such anchor, with a chain of
the content words after it, forms one signature, and a text's fingerprint is the set of its signature hashes. Sets of
very different sizes cannot be similar, so they are partitioned by size and compared only within the same or adjacent
partitions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spotgauge.llm.rows import bind, text_or_empty
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.scratch import materialize

# Articles, demonstratives and auxiliary verbs of English, German, French and Spanish.
ANCHORS = """
    a an the this that there is are was were be been has have had can will do does
    der die das den dem des ein eine ist sind war hat wird
    le la les un une du est sont ont
    el los las una del es son
""".split()

# Conjunctions, prepositions and pronouns of the same languages. Chains skip these and the anchors.
FUNCTION_WORDS = """
    and or but as at by for from in of on to with it its he she they we you i not
    und oder als auf für im mit von zu sich nicht
    et ou que qui au avec dans de en par pour sur il elle pas
    y o al con para por se su lo no
""".split()

# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_TOLERANCE = 1e-9
# Prose has an anchor about every eight words. When anchors are much sparser, their chains no longer represent the text.
_MOST_WORDS_PER_SPOT, _LONG_STRETCH = 20, 50


def signatures(
    text: Column,
    chain: int = 3,
    spacing: int = 1,
    words_per_spot: int | None = _MOST_WORDS_PER_SPOT,
    long_stretch: int | None = _LONG_STRETCH,
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text. The result is deterministic and never empty.

    Words are lowercased runs of letters and digits. A chain takes every `spacing`-th content word after its anchor, up
    to `chain` words. Where anchors are sparse, as in a list or an unsupported language, every word also starts a
    fallback chain that includes stopwords. The fallback covers the whole text if it has less than one distinct chain
    per `words_per_spot` words, and otherwise each gap without a chain's anchor that spans at least `long_stretch` words
    or half the text. Set both to None for standard SpotSigs. A text with no chains, including a null one, gets its own
    hash as its only signature.
    """

    def hash_chain(anchor: Column, tokens: Column, start: Column) -> Column:
        chain_words = (
            get(tokens, start + spacing * step - 1) for step in range(1, chain + 1)
        )
        return xxhash64(anchor, *chain_words)

    def extract_spots(words: Column, content_words: Column) -> Column:
        def build_spot(pos: Column, rank: Column) -> Column:
            # `rank` stopwords precede `pos`, so `pos - rank` is the index of the next content word.
            has_chain = words[pos].isin(ANCHORS) & (
                pos - rank + spacing <= size(content_words)
            )
            signature = hash_chain(words[pos], content_words, pos - rank)
            return when(
                has_chain, struct(pos.alias("place"), signature.alias("signature"))
            )

        stopword_positions = array_compact(
            transform(words, lambda word, pos: when(_is_stopword(word), pos))
        )
        return array_compact(transform(stopword_positions, build_spot))

    def compute_signatures(words: Column) -> Column:
        def add_fallback_signatures(spots: Column) -> Column:
            positions = _uncovered_positions(
                spots, size(words), words_per_spot, long_stretch
            )
            fallback = transform(
                positions, lambda pos: hash_chain(words[pos], words, pos + 1)
            )
            chain_starts = words if words_per_spot or long_stretch else spots
            return when(size(chain_starts) > 0, concat(spots["signature"], fallback))

        content_words = F.filter(words, lambda word: ~_is_stopword(word))
        return bind(
            bind(content_words, lambda bound: extract_spots(words, bound)),
            add_fallback_signatures,
        )

    text = coalesce(text, lit(""))
    hashes = bind(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        compute_signatures,
    )
    return sort_array(array_distinct(coalesce(hashes, array(xxhash64(text)))))


def _uncovered_positions(
    spots: Column,
    word_count: Column,
    words_per_spot: int | None,
    long_stretch: int | None,
) -> Column:
    """Return the positions of words that need fallback signatures because `spots` does not cover them."""

    def get_gap_positions(end: Column, spot_index: Column) -> Column:
        start = coalesce(get(spots, spot_index - 1)["place"] + 1, lit(0))
        is_long = (
            end - start >= least(lit(long_stretch), word_count / 2)
            if long_stretch
            else lit(False)
        )
        return when(is_long, sequence(start, end - 1))

    positions = flatten(
        array_compact(
            transform(array_append(spots["place"], word_count), get_gap_positions)
        )
    )
    is_sparse = size(array_distinct(spots["signature"])) < word_count / lit(
        words_per_spot
    )
    return when(is_sparse, sequence(lit(0), word_count - 1)).otherwise(positions)


def _is_stopword(word: Column) -> Column:
    return word.isin(ANCHORS + FUNCTION_WORDS)


def signatures_to_hex(signature_set: Column) -> Column:
    """Encode a signature set as a string of 16 lowercase hex digits per signature."""
    return lower(
        array_join(
            transform(signature_set, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )


def length_partition(signature_set: Column, threshold: float) -> Column:
    """Return a set's log-scale size partition. Sets with similarity >= `threshold` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return floor(log(size(signature_set)) / -math.log(threshold - _TOLERANCE))


def likeness(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or null if below `threshold`. Pairs are pruned by size first."""
    sizes = size(left), size(right)
    jaccard = bind(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    if not threshold:
        return jaccard
    are_neighbours = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        <= 1
    )
    can_match = are_neighbours & (
        least(*sizes) >= (threshold - _TOLERANCE) * greatest(*sizes)
    )
    return when(can_match, bind(jaccard, lambda value: when(value >= threshold, value)))


def fingerprint_documents(documents: DataFrame, **options: int | None) -> DataFrame:
    """Return `doc_id` and `signatures` per row, keeping null and duplicate ids. `options` go to `signatures`."""
    return documents.select(
        "doc_id", signatures(text_or_empty(), **options).alias("signatures")
    )


def candidate_pairs(
    query_sets: DataFrame, corpus_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the (`query_set_id`, `set_id`) pairs whose similarity could reach `threshold`, using prefix filtering.

    Both inputs have one row per set, with `set_id` and `signatures`. Under any global ordering of signatures, two
    matching sets share a signature within the first `1 - threshold` fraction of each, so indexing only those prefixes
    loses no matches. Signatures are ordered by ascending frequency, which keeps boilerplate out of the index unless it
    makes up nearly all of a text.
    """
    sigs = col("signatures")
    counts = (
        corpus_sets.select(explode(sigs).alias("signature"))
        .groupBy("signature")
        .agg(count("*").alias("holders"))
    )
    frequency_lookup = LookupTable.of(counts.where("holders > 1"), ["signature"])

    def build_prefix_index(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "set_id",
            length_partition(sigs, threshold).alias("partition"),
            (floor(size(sigs) * (1 - threshold + _TOLERANCE)) + 1).alias("indexed"),
            explode(sigs).alias("signature"),
        )
        rank = row_number().over(
            Window.partitionBy("set_id").orderBy(
                asc_nulls_first("holders"), "signature"
            )
        )
        ranked = frequency_lookup.attach(
            exploded, "left", spread_by="set_id"
        ).withColumn("place", rank)
        return materialize(
            ranked.where("place <= indexed").select("set_id", "partition", "signature")
        )

    neighbours = explode(sequence(col("partition") - 1, col("partition") + 1))
    probes = (
        build_prefix_index(query_sets)
        .withColumnRenamed("set_id", "query_set_id")
        .withColumn("partition", neighbours)
    )
    hits = LookupTable.of(probes, ["partition", "signature"]).attach(
        build_prefix_index(corpus_sets), spread_by="set_id"
    )
    return hits.select("query_set_id", "set_id").distinct()


def find_matches(
    queries: DataFrame, corpus: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicates of fingerprinted `queries` in a fingerprinted `corpus`.

    Returns `query_id`, `doc_id`, `copies` and `likeness`. Corpus rows with identical signature sets are reported once,
    with their smallest `doc_id` and their row count as `copies`. Only pairs from `candidate_pairs` are compared.
    """
    deduplicated = corpus.groupBy("signatures").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    # The set id is shuffled with every signature, so use a compact integer. Materializing the sets keeps it stable.
    corpus_lookup = LookupTable.of(
        deduplicated.withColumn("set_id", monotonically_increasing_id()), ["set_id"]
    )
    query_sets = queries.select(
        col("doc_id").alias("query_id"), "signatures"
    ).distinct()
    query_sets = materialize(
        query_sets.withColumn(
            "set_id", unhex(sha2(signatures_to_hex(col("signatures")), 256))
        )
    )
    candidates = materialize(
        candidate_pairs(
            query_sets.drop("query_id").distinct(), corpus_lookup.facts, threshold
        )
    )
    candidates_with_sets = corpus_lookup.attach(candidates, spread_by="query_set_id")
    renamed_queries = query_sets.withColumnsRenamed(
        {"set_id": "query_set_id", "signatures": "query_signatures"}
    )
    similarity = likeness(col("query_signatures"), col("signatures"), threshold)
    return (
        LookupTable.of(renamed_queries, ["query_set_id"])
        .attach(candidates_with_sets, spread_by="set_id")
        .select("query_id", "doc_id", "copies", similarity.alias("likeness"))
        .where(col("likeness").isNotNull())
    )
