"""Queries that run each operator on a full table with production settings. All take (spark, data_dir)."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.decontamination import find_benchmark_leaks
from pricewright.llm.fitting import is_held_out
from pricewright.llm.html_text import extract_main_text
from pricewright.llm.mixing import mix_sources, assign_cyclic_weights, word_count
from pricewright.llm.near_dedup import MinHashConfig, find_near_duplicate_groups
from pricewright.llm.neighbours import find_nearest_neighbours
from pricewright.llm.quality import fit_quality_model
from pricewright.llm.substring_dedup import remove_seen_passages
from pricewright.llm.suffix_dedup import remove_repeated_passages
from pricewright.llm.token_counts import count_tokens
from pricewright.llm.tokens import WORD_PATTERN
from pricewright.llm.toxicity import fit_toxicity_model
from pricewright.runtime.storage import join_path, materialize, materialize_steps

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.5
PASSAGE_WORDS = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams that occur in an earlier document, and hash the remaining text."""
    deduped = remove_seen_passages(_texts(spark, data_dir), min_words=13)
    normalised_text = F.trim(
        F.regexp_replace("kept", r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id",
        F.col("n_tokens").alias("n_words"),
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
),
judged AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS seen FROM runs),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 400-byte substrings that repeat in the corpus, and hash the remaining bytes.

    A repeated 50-word passage is often under 400 bytes and is retained. ``n_repeated_words`` counts the words in all
    such passages, whether or not they are removed.
    """
    texts = _texts(spark, data_dir)

    def count_repeated_words() -> DataFrame:
        with_repeats = remove_repeated_passages(
            texts, min_tokens=PASSAGE_WORDS, unit="words"
        ).filter(F.col("n_removed") > 0)
        return with_repeats.groupBy("doc_id").agg(
            F.max("n_removed").alias("n_repeated_words")
        )

    repeated_word_counts = materialize_steps(spark, "passages", count_repeated_words)
    deduped = remove_repeated_passages(texts, min_tokens=400, unit="bytes").select(
        "doc_id",
        F.col("n_tokens").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return deduped.join(repeated_word_counts.hint("merge"), "doc_id", "left").fillna(
        {"n_repeated_words": 0}
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans. Held-out labels are excluded from training."""
    docs = _texts(spark, data_dir)
    scored = fit_toxicity_model(docs, read_training_labels(spark, data_dir)).transform(
        docs
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        predicted,
        "spans",
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    ).pairs


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with at most three passes per source."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        "sizes",
    )
    mixed = mix_sources(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        max_passes=3,
        size=F.col("size"),
    )
    allocations = mixed.withColumns(
        {"target": F.col("targets")[0], "taken": F.col("copies")[0] * F.col("size")}
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's length in tokens of ``byte_bpe_50k.json``, which lies in ``$TOKENIZER_DIR`` by default."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(_texts(spark, data_dir), path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 80% Jaccard similarity of 4-word shingles, and flag the first document per group."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), MinHashConfig(shingle_words=4, min_percent=80)
    )


MINHASH_NEAR_DEDUP_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i + 1:i + 4], ' ') FOR i IN range(greatest(len(w) - 3, 1))]) AS s
    FROM texts WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
    ) p
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * p.n >= 80 * (a.n + b.n - p.n)
),
reachable(doc_id, one) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reachable JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as training data: 0 is low quality, 1 well formed but toxic, 2 well formed and non-toxic.

    ``kept`` flags documents that are at least 50% likely to be well formed. Held-out labels are excluded from training.
    """
    docs = _texts(spark, data_dir)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    model = fit_quality_model(
        docs,
        read_training_labels(spark, data_dir).select("doc_id", grade.alias("grade")),
    )
    return model.transform(docs, min_grade=1).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark items in each document, either verbatim or with up to 20% of their words edited."""
    leaks = find_benchmark_leaks(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select("doc_id", "contaminated", "matches")
