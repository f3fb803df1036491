"""Named jobs ``(spark, data_dir) -> DataFrame`` that run the text operators
over whole tables: ``documents`` (doc_id, text), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Paths of tokenizers come from TOKENIZER_DIR.

Where a job reports spans or ids, it does so as digests (SHA-256 of the spans,
CRC-32 of the ids), so that runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import decontamination, exact_dedup, infilling, line_dedup, packing, personal_data, secrets, simhash, spellings, suffix_tree, token_store, toxicity
from storepulse.llm.shared import lower_ascii, new_folder

END_OF_TEXT = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of exact copies and the row that stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    found = exact_dedup.exact_duplicates(docs.withColumn("text_sha256", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Trained on labelled documents outside the held-out fifth."""
    learnt = labels.where(~held_out()).select("doc_id", "toxic")
    return toxicity.train_toxicity(docs.select("doc_id", "text").join(learnt, "doc_id"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic; from 0.5 on it is predicted to be."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    packed = packing.pack_documents(documents(spark, data_dir), tokenizer_path(), END_OF_TEXT)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token files and read back."""
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(documents(spark, data_dir), folder, tokenizer_path(), END_OF_TEXT)
    tokens = token_store.read_tokens(spark, folder)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return tokens.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the four plain kinds, and all spans."""
    found = personal_data.personal_data(documents(spark, data_dir).select("doc_id", "text"))
    kinds = (personal_data.EMAIL, personal_data.IP, personal_data.CARD, personal_data.PHONE)
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [count_kind(F.col("found"), k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the benchmark items it holds."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_leaks(documents(spark, data_dir).select("doc_id", "text"), benchmark)
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), F.col("leaks.item_id").alias("item_ids"), F.col("leaks.coverage").alias("coverages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the known forms, and all spans."""
    found = secrets.find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    kinds = (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [count_kind(F.col("found"), k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the numbers of its lines that repeat an earlier one, exactly or nearly."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return docs.select("doc_id").join(line_dedup.repeated_lines(docs), "doc_id", "left").select(
        "doc_id", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: digests of what the model
    sees and of the text rebuilt from it."""
    made = infilling.fill_in_middle(documents(spark, data_dir).select("doc_id", "text"))
    restored = infilling.original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the corpus with its likely right spelling. Some words lose a
    letter first, so that there are variants to find."""
    return spellings.spelling_variants(spellings.vocabulary(documents(spark, data_dir), slip_one_in=97))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability by a model of the other four fifths of
    the corpus, or for the documents in those, of the texts it has learnt from."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    not_learnt = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = suffix_tree.train(docs.where(~F.coalesce(not_learnt, F.lit(False))))
    scored = suffix_tree.score(docs, model)
    train_tokens = F.lit(model.tree.total).cast("long").alias("train_tokens")
    return scored.select("doc_id", not_learnt.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")
