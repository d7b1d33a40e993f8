"""Corpus jobs over the tables ``documents``, ``pages`` and ``embeddings``, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import language_model, licenses, mixing, neighbors, quality, repetition, simhash, tokens, warc, whitening
from vellum.llm.line_dedup import drop_repeated_lines
from vellum.llm.personal_data import KINDS, find_personal_data
from vellum.session import checkpoint, job_dir, read_table

#: Tokens that fit in a training window.
WINDOW_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of all documents, and whether each exceeds the training window."""
    text = F.coalesce("text", F.lit(""))
    counts = tokens.token_counts(text, tokenizer_file("piece_bpe_32k.model"), WINDOW_TOKENS)
    return (
        read_table(spark, source, "documents")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counts.alias("counts"))
        .select(
            "doc_id",
            "n_bytes",
            "counts.n_tokens",
            (F.col("counts.n_tokens") > WINDOW_TOKENS).alias("over_limit"),
            "counts.fitting_chars",
        )
    )


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    trip = tokens.round_trip(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return (
        read_table(spark, source, "documents")
        .select("doc_id", trip.alias("trip"))
        .select(
            "doc_id",
            (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("trip.ids", 256).alias("ids_sha256"),
            F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of three-word shingles, within two bits."""
    groups = simhash.near_duplicates(read_table(spark, source, "documents"), "doc_id", "text", shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """What stays of every document once the lines that ten or more documents share are gone."""
    kept = drop_repeated_lines(read_table(spark, source, "documents").select("doc_id", "text"), "doc_id", "text", min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages as web archives, equal payloads once, and list the captures found in them."""
    archives = job_dir(spark, "page_archives", source)
    warc.write_captures(read_table(spark, source, "pages"), archives, "page_id", "url", "html")
    return warc.read_captures(spark, archives).select(
        F.col("metadata")["page"].cast("long").alias("page_id"),
        "response.payload_bytes",
        F.substring_index(F.col("response.fields")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.col("metadata")["revisits"].cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether it is kept."""
    rows = quality.ledger(read_table(spark, source, "documents").select("doc_id", "text"), "text")
    return rows.select(
        "doc_id",
        *(c for c in quality.MEASURES),
        "failures",
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("v1").alias("kept"),
    )


def quality_rule_effects(spark: SparkSession, source: str) -> DataFrame:
    """For each quality rule the documents that fail it, and those that it alone keeps out."""
    return quality.ablation(quality.ledger(read_table(spark, source, "documents").select("doc_id", "text"), "text"), "v1")


#: Weights of the mixture; nodes that are not named weigh 1 among their siblings.
MIXTURE = {("tables",): 0.1, ("prose", "en"): 3.0}
WORDS = "[^ \\t-\\r]+"


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """A training mixture of half the corpus's words, balanced by domain, language and source.

    Documents with cells between bars are the domain ``tables``, all others ``prose``.
    Small sources may be read up to four times.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, source, "documents").select(
        "doc_id",
        F.when(F.contains(text, F.lit(" | ")), "tables").otherwise("prose").alias("domain"),
        "lang",
        "source",
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"),
    )
    documents = checkpoint(documents)
    budget = (documents.agg(F.sum("n_words")).first()[0] or 0) // 2
    return mixing.mix(documents, "doc_id", F.col("n_words"), ["domain", "lang", "source"], MIXTURE, budget, max_epochs=4, seed=7)


def document_language_scores(spark: SparkSession, source: str) -> DataFrame:
    """How likely every document is under a three-word model of all other documents."""
    return language_model.score_documents(read_table(spark, source, "documents"), "doc_id", "text", order=3)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns' finds, and all spans."""
    found = find_personal_data(read_table(spark, source, "documents"), "doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("fixed")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = read_table(spark, source, "embeddings")
    found = neighbors.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), "vec_id", "embedding", k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


#: Phrases that name a family of licenses, next to the wording of single licenses.
LICENSE_FAMILIES = {"mit": ["mit license"], "apache": ["apache license"], "gpl": ["general public license"]}


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License families named in every document, and the licenses whose notice or text it holds."""
    found = licenses.find_licenses(F.col("text"), LICENSE_FAMILIES | licenses.LICENSES)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    named = F.filter("found.places", lambda x: x["label"].isin(*LICENSE_FAMILIES))
    starts = F.transform("named", lambda x: x["start"])
    documents = read_table(spark, source, "documents").select("doc_id", found.alias("found")).withColumn("named", named)
    return documents.select(
        "doc_id",
        "found.n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("found.places")).alias("labels"),
        "found.score",
    )


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding on the up to 16 main components, whitened, a row for each component."""
    vectors = read_table(spark, source, "embeddings")
    model = whitening.fit_whitening(vectors, "embedding", components=16, scale=64)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    placed = vectors.select("vec_id", model.apply(F.col("embedding")).alias("at")).select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("i", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained.tolist()), F.col("i") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def word_repetitions(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in a table of ``doc_id, text``: their number, the longest, and digests of all runs and of what is left."""
    found = documents.select("doc_id", repetition.find_runs(F.col("text"), min_words=12).alias("found")).select("doc_id", "found.*")
    # The greatest struct is the longest run with, on ties, the smallest start and then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    longest = found.withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
