"""Quality rules for documents: fixed counts and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed word unigrams and bigrams, one of
trusted documents and one of the whole corpus. A document's score is the mean log
ratio of its n-grams, so length does not matter. A document is kept when the score
reaches a threshold that nearly all trusted documents reach when each part of them is
scored by what the other parts taught.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.llm.columns import computed, total

BUCKETS = 2**16
#: Parts of the trusted documents, each scored without what it taught.
PARTS = 4
#: Share of the corpus distribution mixed into the trusted one; bounds the ratio of unseen n-grams.
CORPUS_SHARE = 0.1
#: Share of trusted documents that may fall below the threshold, and the slack given below it.
TRUSTED_LOSS, SLACK = 0.002, 0.05

#: Places of the filter that finds the trusted documents; it takes 16 MB at most.
FILTER_BITS = 2**27

_BLANKS = r"[\x20\x09-\x0D]+"


def _hashed_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each text's word hashes (``hashes``) and characters in words, beside the kept columns."""
    words = computed(docs, keep, words=F.array_remove(F.split(F.coalesce("text", F.lit("")), _BLANKS), ""))
    return computed(words, keep, hashes=F.transform("words", lambda w: F.xxhash64(w)),
                    word_chars=F.length(F.array_join("words", "")).cast("bigint"))


def _ngram_buckets(hashes: str) -> Column:
    """Buckets of a text's words and of its pairs of neighbours."""
    pairs = F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))),
                        lambda h, i: F.xxhash64(F.get(F.col(hashes), i), h).bitwiseAND(BUCKETS - 1))
    return F.concat(F.transform(hashes, lambda h: h.bitwiseAND(BUCKETS - 1)), pairs)


def _counts(docs: DataFrame) -> DataFrame:
    """The fixed counts of each document, with its word hashes for the score."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = computed(docs, ["doc_id", "text"], lines=lines)
    base = computed(base, ["doc_id", "text"], n_symbols=F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
                    n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
    rows = _hashed_words(base, ["doc_id", "n_symbols", "n_dup_lines"])
    passed = ["doc_id", "n_symbols", "n_dup_lines", "word_chars", "hashes"]
    windows = F.transform(F.slice("hashes", 5, F.greatest(F.size("hashes"), F.lit(1))), lambda h, i: F.xxhash64(
        *[F.get(F.col("hashes"), i + k) for k in range(4)], h))
    rows = computed(rows, passed, windows=windows)
    # Only texts with a repeated window need the sorted list of (window, position).
    ranked = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = computed(rows, passed, ranked=ranked)
    twice = F.filter("ranked", lambda x, i: (x.h == F.get(F.col("ranked"), i - 1).h) | (x.h == F.get(F.col("ranked"), i + 1).h))
    rows = computed(rows, passed, at=F.sort_array(F.transform(twice, lambda x: x.i)))
    covered = total(F.transform("at", lambda x, i: F.least(F.lit(5), F.coalesce(x - F.get(F.col("at"), i - 1), F.lit(5)))))
    return rows.select("doc_id", F.size("hashes").cast("bigint").alias("n_words"), "word_chars",
                       F.coalesce("n_symbols", F.lit(0)).cast("bigint").alias("n_symbols"), "n_dup_lines",
                       F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"), "hashes")


def _score() -> Column:
    """Mean of the column ``ratios`` over the n-grams of the column ``hashes``; 0 without words."""
    return F.coalesce(total(F.transform(_ngram_buckets("hashes"), lambda b: F.get("ratios", b.cast("int"))), "double")
                      / F.nullif(2 * F.size("hashes") - 1, F.lit(-1)), F.lit(0.0))


def log_ratios(docs: DataFrame) -> list[list[float]]:
    """Log ratio of each n-gram bucket between trusted documents and all documents.

    ``part`` numbers the parts of the trusted documents and is null for others. Returns the
    ratios without each part and those of all. The corpus is counted whole in one pass;
    only PARTS + 1 numbers a bucket reach the driver.
    """
    grams = _hashed_words(docs, ["part"]).select("part", F.explode(_ngram_buckets("hashes")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.array(*[F.count_if(F.col("part") == k) for k in range(PARTS)]).alias("of")).collect()
    n, tables = sum(r.n for r in counts), []
    for without in [*range(PARTS), None]:
        trusted = [sum(r.of) - (0 if without is None else r.of[without]) for r in counts]
        fit, ratios = sum(trusted), [0.0] * BUCKETS
        for r, own in zip(counts, trusted, strict=True) if fit else []:
            ratios[r.bucket] = math.log((1 - CORPUS_SHARE) * (own / fit) / (r.n / n) + CORPUS_SHARE)
        tables.append(ratios)
    return tables


def _in_parts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Documents with the ``part`` of the trusted ones that each belongs to, null for the others.

    Texts stay where they lie: a filter of hashed ids finds the trusted documents among
    them, and the few ids that it takes for trusted ones are named to every task.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = trusted.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    near = docs.withColumn("at", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "at", "left").withColumn(
        "near", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)) & F.col("doc_id").isNotNull())
    mistaken = (near.where("near").select("doc_id").distinct().join(trusted, "doc_id", "left_anti").withColumn("mistaken", F.lit(True)))
    return near.join(F.broadcast(mistaken), "doc_id", "left").select("doc_id", "text", F.when(
        F.col("near") & F.col("mistaken").isNull(), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).alias("part"))


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by fixed counts and by its likeness to trusted text.

    ``labels`` (doc_id, quality) names trusted documents by quality 1; all of them teach
    the score and set its threshold. Returns one row per input row: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score and kept.

    * A null or blank text has no words and fails the base rule.
    * Without trusted documents every score is 0 and only the base rule decides.
    * Other columns of either table are not read; repeated rows are judged alike.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    trusted = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    flagged = _in_parts(docs, trusted)
    # As results of subqueries the ratios reach every task, but are not written out in the plan and each of its descriptions.
    *others, table = [docs.sparkSession.createDataFrame([(ratios,)], "ratios array<double>").scalar() for ratios in log_ratios(flagged)]
    of_others = F.coalesce(*[F.when(F.col("part") == k, ratios) for k, ratios in enumerate(others)])
    low = (_hashed_words(flagged.where("part is not null"), ["part"]).withColumn("ratios", of_others).select(_score().alias("score"))
           .agg(F.percentile_approx("score", TRUSTED_LOSS, 10_000)).first()[0])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (_counts(docs).withColumn("base_failed", failed).withColumn("ratios", table).withColumn("score", _score()).drop("hashes", "ratios")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min(low or 0.0, 0.0) - SLACK)))
