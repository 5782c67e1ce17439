"""Predefined queries over a directory of text corpus tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from growthledger.llm.decontamination import contamination_report, find_leaks
from growthledger.llm.extraction import extract_main_text
from growthledger.llm.language import fit_language_model, identify_languages
from growthledger.llm.mixing import Recipe, plan_mix
from growthledger.llm.search import quantize, top_k_by_inner_product
from growthledger.llm.simhash import near_duplicate_groups
from growthledger.llm.span_labels import labelled_sample, with_cue_spans
from growthledger.llm.toxicity import fit_toxicity_model, score_toxicity
from growthledger.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from growthledger.llm.warc import read_warc, resolve_revisits, write_warc
from growthledger.storage.folders import new_scratch_folder

TRAINING_MIX = Recipe(weights=(3, 1, 2), volume=1.5, max_copies=2)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a corpus table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and toxic spans, excluding the 20% marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    examples = with_cue_spans(
        labelled_sample(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    )
    scored = score_toxicity(docs, fit_toxicity_model(examples))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), scale=256).alias("vector")
    )
    return top_k_by_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    folder = new_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    records = resolve_revisits(read_warc(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches most closely."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule, if any."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )
