"""Corpus jobs: each takes a SparkSession and the folder of corpus tables and returns its result.

The operators give texts, spans and ids; these jobs reduce them to counts and digests by which
two runs over the same corpus can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.bpe import decode_texts, encode_texts, load_vocabulary
from shopcast.llm.chat import format_turns, read_back, text_parts
from shopcast.llm.decontamination import with_benchmark_hits
from shopcast.llm.filter_audit import audit_filters, filter_failures
from shopcast.llm.language import labelled_sample, train, with_language
from shopcast.llm.licenses import file_licenses
from shopcast.llm.line_dedup import drop_repeated_lines
from shopcast.llm.manifest import document_proofs, record_digest
from shopcast.llm.near_duplicates import near_duplicate_components
from shopcast.llm.personal_data import span_text, with_personal_data
from shopcast.llm.repeated_passages import cut_repeated_passages
from shopcast.llm.sharding import shard_documents
from shopcast.llm.tables import corpus_table
from shopcast.llm.vector_search import top_inner_products


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of texts whose three-word n-grams are at least 90% similar."""
    return near_duplicate_components(corpus_table(spark, folder, "documents"), shingle_words=3, similarity=0.9)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one but for one word at most."""
    return drop_repeated_lines(corpus_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the four fifths of them that aren't held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out("doc_id").alias("held_out"))
    network = train(labelled_sample(docs.where("NOT held_out")))
    return with_language(docs.drop("lang"), network).drop("text")


def _held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses and numbers of persons each document holds, and where."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = with_personal_data(docs)
    basic = ("email", "ip", "card", "phone")
    return (
        found.withColumn("basic", F.filter("spans", lambda s: s["kind"].isin(*basic)))
        .select(
            "doc_id",
            *[F.expr(f"CAST(size(filter(basic, s -> s.kind = '{kind}')) AS LONG) AS n_{kind}") for kind in basic],
            F.sha2(span_text("basic"), 256).alias("base_sha256"),
            span_text().alias("spans"),
        )
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, and digests of its ids and of the text decoded from them."""
    encoder = load_vocabulary(spark)
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, encoder).drop("text"), encoder)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 16 shards, and its shard among 17."""
    manifest = shard_documents(corpus_table(spark, folder, "documents"), shards=16)
    return manifest.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, corpus_table(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(hit_words, 0L, (n, r) -> n + r.end - r.first)")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is divisible by 50, the five others of the highest inner product."""
    return top_inner_products(corpus_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5, scale=256)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of conversations (conv_id, turn, role, text) once formatted for training."""
    return read_back(format_turns(turns.withColumn("parts", text_parts())))


def inherited_licenses(files: DataFrame) -> DataFrame:
    """The licence of each file (doc_id, path, text), its own or that of a folder above."""
    return file_licenses(files)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, at each step of every order."""
    failures = filter_failures(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    return audit_filters(failures)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left once passages of 50 bytes that stand in an earlier one are cut."""
    found = cut_repeated_passages(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("cut").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the corpus manifest, checked after half of them lost their line breaks."""
    cut = record_digest(text=F.replace("text", F.lit("\n"), F.lit("")))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    proofs = document_proofs(corpus_table(spark, folder, "documents"), F.when(chosen, cut).otherwise(record_digest()))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
