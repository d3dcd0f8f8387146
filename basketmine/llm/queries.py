"""Per-document reports that run each operator on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``), each stored as ``NAME.parquet``.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    transform,
)

from basketmine.llm.alignment import align_tokens, count_links, summarize_alignments
from basketmine.llm.chat import audit_examples, build_reply_examples
from basketmine.llm.columns import in_fold, utf8
from basketmine.llm.decontamination import find_leaks
from basketmine.llm.language_id import train_languages
from basketmine.llm.licenses import license_labels, scan_licenses
from basketmine.llm.manifest import build_manifest, verify_copy
from basketmine.llm.mixing import MAX_POOLS, mix_sources
from basketmine.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    unpack_sequences,
)
from basketmine.llm.quality import (
    fails_base_rules,
    learn_quality_rules,
    rejection_reason,
    text_statistics,
)
from basketmine.llm.sharding import assign_shards, stored_size
from basketmine.llm.simhash import near_duplicate_groups
from basketmine.llm.suffix_dedup import find_repeats, non_repeated_bytes
from basketmine.llm.toxicity import TOXIC_SCORE, train_toxicity
from basketmine.sources.scratch import broadcast_if_small, materialize, spread
from basketmine.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
N_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)

# DuckDB SQL equivalent of the first five columns of ``chat_report``.
CHAT_DIGESTS_SQL = """
WITH chats AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role NULLS FIRST, text NULLS FIRST)
            AS transcript,
        string_agg(if(role = 'assistant', concat(text), ''), '' ORDER BY turn NULLS LAST, text NULLS FIRST) AS trained
    FROM conversations GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256
FROM chats
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names a license, and the labels of all matched names, notices and license texts."""
    scanned = _read_documents(spark, data_dir).select(
        "doc_id", scan_licenses("text").alias("scan")
    )
    matches = col("scan.matches")
    name_matches = F.filter(matches, lambda match: match.kind == "name")
    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        array_join(license_labels(name_matches), ",").alias("base_labels"),
        array_join(license_labels(matches), ",").alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with details of the highest-overlap match.

    Items short enough to match by chance are only counted, in ``n_short_items``.
    """
    scanned = find_leaks(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    leaks_by_overlap = transform(
        "leaks", lambda leak: struct(leak.overlap.alias("overlap"), leak.alias("leak"))
    )
    best_match = array_max(leaks_by_overlap).leak
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        best_match.item_id.alias("item_id"),
        coalesce(best_match.overlap, lit(0.0)).alias("overlap"),
        best_match.has_answer.alias("has_answer"),
        best_match.cosine.alias("cosine"),
        F.size("short_matches").alias("n_short_items"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    zero = lit(0).cast("bigint")
    return find_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        length(utf8("text")).cast("bigint").alias("n_bytes"),
        aggregate("repeats", zero, lambda acc, span: acc + span.end - span.start).alias(
            "n_removed"
        ),
        F.size("repeats").cast("bigint").alias("n_spans"),
        sha2(non_repeated_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 2, 4)
    prediction = train_languages(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece unpacked from 2,048-token sequences, with a checksum of its token IDs."""
    pieces = unpack_sequences(training_sequences(_read_documents(spark, data_dir)))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, whether it passes the quality filter, and any rejection reason."""
    doc_stats = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
    )
    statistics = col("statistics")
    reason = rejection_reason(
        statistics,
        learn_quality_rules(doc_stats, read_table(spark, data_dir, "labels")),
    )
    return doc_stats.select(
        "doc_id",
        *(
            f"statistics.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        fails_base_rules(statistics).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 1, 3)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards, contiguous by ``doc_id`` and balanced by size in bytes.

    Adding a shard moves every boundary, so no stable assignment is guaranteed and ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = stored_size("text")
    checksum = crc32(utf8("text"))
    return assign_shards(docs, N_SHARDS, size, ["doc_id", checksum]).select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Compute each conversation's digests from its formatted examples."""
    return audit_examples(build_reply_examples(turns, keep_unanswered=True))


def manifest_report(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Report each document's manifest digests, a digest of its proof, and whether it is intact in ``copy``."""
    siblings = transform("proof", lambda step: concat(step.left, step.right))
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    verification = verify_copy(build_manifest(docs), copy)
    return verification.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document for a corpus-sized mixture, with at most three copies of each.

    Source weights cycle through 1, 2, 3 in source name order, with nulls last.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "source", "text")
    source_names = (
        read_table(spark, data_dir, "documents")
        .select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    weights = {
        row.source: weight
        for row, weight in zip(source_names.take(MAX_POOLS), cycle(SOURCE_WEIGHTS))
    }
    mixed, sources = mix_sources(docs, array("source"), weights)
    sources = broadcast_if_small(sources)
    n_sampled_words = (col("size") * F.size("uses")).alias("taken")
    mixed = mixed.join(sources, mixed.source.eqNullSafe(sources.source))
    return mixed.select("doc_id", "size", "source_size", "target", n_sampled_words)


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each document's byte-level and SentencePiece tokens align, and how common that is in the corpus."""
    paths = (
        _tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    aligned = materialize(align_tokens(_read_documents(spark, data_dir), *paths))
    return summarize_alignments(aligned, count_links(aligned))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into padded sequences of 2,048 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = tokenize_into_pieces(
        docs, _tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return assemble_sequences(pack_pieces(pieces), pad_id=END_OF_DOCUMENT_ID)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
