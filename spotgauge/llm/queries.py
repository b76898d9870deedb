"""Queries that run each text operator with production settings on a full table in a data directory.

Texts and ids are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from spotgauge.llm import licenses, line_dedup, mixing, simhash, spot_signatures
from spotgauge.llm.exact_dedup import ExactDedupIndex
from spotgauge.llm.language import LanguageProfiles
from spotgauge.llm.quality import QualityModel
from spotgauge.llm.tables import DOCUMENTS, LABELS
from spotgauge.llm.token_store import TokenStore
from spotgauge.llm.tokenizing import tokenizer_path
from spotgauge.llm.url_filter import ALLOW, BLOCK, Rule
from spotgauge.sources.scratch import materialize, create_scratch_folder

STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.7
QUERY_ID_MODULUS = 20
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, epochs=2)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the 25% split whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = (
        LABELS.load(spark, data_dir)
        .where(~is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    return QualityModel.fit(DOCUMENTS.load(spark, data_dir), labels)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back by key, and return its offset, length and checksum."""
    documents = DOCUMENTS.load(spark, data_dir)
    store_dir = create_scratch_folder(spark, "tokens")
    store = TokenStore.write(
        documents, store_dir, tokenizer_path(STORE_TOKENIZER), EOS_TOKEN_ID
    )
    return store.fetch_all(spark).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; return line counts and a digest of each remaining text."""
    return line_dedup.dedup_lines(DOCUMENTS.load(spark, data_dir)).select(
        "document.doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with SpotSigs similarity >= 0.8, including self-matches, for each `doc_id` divisible by 20."""
    corpus = materialize(
        spot_signatures.fingerprint_documents(DOCUMENTS.load(spark, data_dir))
    )
    return spot_signatures.find_matches(
        corpus.where(col("doc_id") % QUERY_ID_MODULUS == 0), corpus
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, and whether it is the row kept."""
    groups = ExactDedupIndex.build(DOCUMENTS.load(spark, data_dir)).groups()
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(DOCUMENTS.load(spark, data_dir))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without the held-out labels."""
    scores = fit_quality_model(spark, data_dir).score(DOCUMENTS.load(spark, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return mixing.count_sampled_words(DOCUMENTS.load(spark, data_dir), MIX_CONFIG)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices. The base columns cover only exact matches of the four common names."""
    license_names = [notice.phrase for notice in licenses.LICENSE_NAMES]
    base_findings = F.filter(
        "findings",
        lambda finding: (finding["edits"] == 0) & finding["phrase"].isin(license_names),
    )
    scanned = licenses.scan_licenses(DOCUMENTS.load(spark, data_dir)).withColumn(
        "base", base_findings
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("findings").alias("findings"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on all labelled documents that are not held out."""
    documents = DOCUMENTS.load(spark, data_dir)
    predictions = LanguageProfiles.fit(documents.where(~is_held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "distance"
    )
