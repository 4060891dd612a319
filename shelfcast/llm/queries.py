"""Queries that apply each corpus operator, with production settings, to a full table in a data directory.

Large outputs are reported as digests so that runs or implementations can be compared.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm import bpe, chat
from shelfcast.llm.decision_lists import judge_by_rules
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.language_model import LanguageModel
from shelfcast.llm.merges import Vocabulary
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pseudonyms import pseudonymize
from shelfcast.llm.quality import classify_quality
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.tables import CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from shelfcast.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from shelfcast.operators.reshape import union_by_name
from shelfcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Documents have no URL, so source is a proxy for the host and language for the site section.
SITE = ("source", "lang")

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Documents are assigned to folds by a checksum of their id. One fold is held out from language model training.
FOLDS, HELD_OUT_FOLD = 7, 2

SECRET_CONF_KEY = "spark.shelfcast.pseudonyms.secret"
DEMO_SECRET = "for trying out only"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret. Set it for real data: the public default lets anyone reverse the pseudonyms."""
    secret = spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    if secret == DEMO_SECRET:
        warnings.warn(
            f"anyone can reverse these pseudonyms; set {SECRET_CONF_KEY} for real data",
            stacklevel=2,
        )
    return secret


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with its loss mask."""
    return chat.build_prefix_examples(read_table(spark, data_dir, CONVERSATIONS))


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the examples, and return digests of each conversation's turns and loss text."""

    def hash_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        return sha2(array_join(lines, ""), 256)

    parsed_df = chat.build_prefix_examples(conversations, keep_unanswered=True).select(
        "conv_id",
        "is_spread",
        when(col("is_last"), chat.parse_turns(col("text"))).alias("turns"),
        struct("n_turns", chat.extract_loss_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    agg_exprs = (
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(hash_turns(col("turns"))).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    # Aggregate separately so that only replies of conversations spread across partitions are shuffled again.
    agg_df = union_by_name(
        parsed_df.filter(cond).groupBy("conv_id").agg(*agg_exprs)
        for cond in ("is_spread", "NOT is_spread")
    )
    return agg_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    documents = pseudonymize(
        read_table(spark, data_dir, DOCUMENTS), get_pseudonym_secret(spark)
    )
    return documents.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_pseudonyms")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, DOCUMENTS), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, given text, source and language, and whether it is kept."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    labels = read_table(spark, data_dir, LABELS)
    return classify_quality(documents, labels, SITE).select(
        "doc_id", "kept", "score", "text_score", "site_prior"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, DOCUMENTS), load_default_vocabulary()
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces so that readers can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether the fixed limits and learned rules keep it, and the rule that does not."""
    verdicts_df = judge_by_rules(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, LABELS)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of the seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    documents = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = LanguageModel.train(documents.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, DOCUMENTS)).drop(
        "text_hash"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the standard URL rules, falling back to its host's trust and distrust scores."""
    return filter_urls(read_table(spark, data_dir, PAGES), URL_RULES)
