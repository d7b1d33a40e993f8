"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``: the session, what the stage before it
kept, and the folder of the input tables.  All but the last return the columns of
``documents``, further ones unchanged; an empty table gives an empty one.  ``run`` writes every stage's result as Parquet and reads it again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import mixing, quality, simhash, tokens
from vellum.llm.line_dedup import drop_repeated_lines
from vellum.llm.queries import MIXTURE, WORDS, tokenizer_file
from vellum.session import checkpoint, job_dir, read_table, write_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality policy."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return quality.ledger(rows, "text").where(quality.passes("v1")).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that ten or more documents share; the first of these keeps them."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    kept = drop_repeated_lines(docs.select("doc_id", "text", others.alias("others")), "doc_id", "text", min_documents=10, keep_first=True)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*(changed.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of every group of near duplicates.

    Rows without an id, and rows that share one, are documents of their own: a group keeps a
    row without an id only if it has no other, and one of the rows that share the smallest id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    # Stored, since the numbers could differ if they were computed again.
    rows = write_table(docs.select(F.struct("*").alias("document"), key.alias("key")), job_dir(spark, "numbered_documents", sf_dir))
    groups = simhash.near_duplicates(rows, "key", "document.text", shingle_words=3, max_bits=2)
    kept = groups.where("key.number = component_id.number").select("key.number")
    return rows_of_numbers(rows, F.col("key.number"), kept).select("document.*")


def rows_of_numbers(rows: DataFrame, number: Column, wanted: DataFrame) -> DataFrame:
    """The rows whose ``number`` (from 0) is in the table ``wanted``, each left where it lies.

    The wanted numbers travel as bitmaps, one bit for each row, instead of the rows.
    """
    # Spark's bitmaps count from 1.
    place = F.col("number") + 1
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    position = F.bitmap_bit_position(number + 1)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (position % 8).cast("int")).bitwiseAND(1)
    found = rows.withColumn("bucket", F.bitmap_bucket_number(number + 1)).join(F.broadcast(bitmaps), "bucket")
    return found.where(bit == 1).drop("bucket", "bits")


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of a mixture of 80 % of the words, balanced by domain, language and source.

    Documents with cells between bars are the domain ``tables``, all others ``prose``.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.struct("*").alias("document"), "doc_id", "lang", "source",
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"),
        F.when(F.contains(text, F.lit(" | ")), "tables").otherwise("prose").alias("domain"),
    )
    budget = (sized.agg(F.sum("n_words")).first()[0] or 0) * 4 // 5
    mixed = mixing.mix(sized, "doc_id", F.col("n_words"), ["domain", "lang", "source"], MIXTURE, budget, seed=7)
    return mixed.select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit integers) and the text decoded from them."""
    trip = tokens.round_trip(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    trips = docs.select("doc_id", "lang", "source", trip.alias("trip"))
    return trips.select("doc_id", "lang", "source", (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"), "trip.ids", "trip.decoded")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mixture", mixture),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus_pipeline", sf_dir)
    for i, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{i}-{name.replace(' ', '-')}")
    return docs
