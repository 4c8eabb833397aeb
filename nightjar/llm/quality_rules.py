"""Quality rules: shape counts of a text and a likelihood ratio against trusted text.

Two decisions are taken for every document.

*Base rules* look at the document alone: too few words, or more than half of
its words inside three-word windows that the text repeats.

*The likelihood ratio* compares two multinomials over hashed n-grams (single
tokens and neighbouring pairs, where a token is a run of letters and digits or
a run of punctuation). One is estimated from trusted documents, the other from
the whole corpus. A document's score is the mean log ratio over its n-grams,
so long and short texts share one threshold. Text like the trusted documents
scores near or above zero; n-grams that the corpus has and trusted text
lacks pull it down.

Both multinomials are smoothed with pseudo-counts in proportion to their own
size. An n-gram seen a few times in the corpus and never in trusted text is
therefore hardly any evidence, and rare names or small languages are not
punished for being rare.

All of it is built-in Spark SQL functions. Counting n-grams combines them before
the shuffle, at most ``buckets`` rows from each task; of the texts, only trusted
ones move. A second pass scores. The table of ``buckets`` weights reaches the second pass as
a scalar subquery; its size is a parameter and doesn't grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOL_RUN = r"[#*$%&|<>]+"
#: Runs of ASCII letters and digits with everything beyond ASCII, and runs of ASCII punctuation.
TOKEN = r"[0-9A-Za-z\x80-\x{10FFFF}]+|[!-/:-@\[-`{-~]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 16384
PSEUDO_COUNT = 20.0
MIN_LOG_RATIO = -0.3
#: Size of the bitmap of trusted ids: one megabyte.
FILTER_BITS = 1 << 23


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def text_shape(text: Column) -> dict[str, Column]:
    """Counts of a text; a null text has none of anything.

    ``n_repeat_words`` counts the words covered by three-word windows that
    occur at least twice in the text, the first occurrence included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOL_RUN, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long"),
    }


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice among ``words``.

    Most texts repeat no window, which a hash set of the windows shows. For the
    others, windows are sorted with their positions so that equal ones are
    neighbours; the positions of repeated ones, in order, then cover up to
    three words each. That is n log n for any length of text.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        repeated = let(ordered, lambda s: F.filter(
            s, lambda x, i: (x["window"] == F.get(s, i - 1)["window"]) | (x["window"] == F.get(s, i + 1)["window"])
        ))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
            lambda seen: seen["n"],
        )

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))).cast("long")


def ngrams(text: Column, buckets: int, made) -> Column:
    """``made(bucket of token, bucket of the token and the next one)`` for each token of a text."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return let(tokens, lambda t: F.transform(t, lambda x, i: made(bucket(x), bucket(x, F.get(t, i + 1)))))


def hashed_ids(ids: DataFrame, bits: int) -> DataFrame:
    """One row: a bitmap with a bit set for the hash of each value of ``id``, as an array of longs."""
    number, bit = bit_of(F.col("id"), bits)
    words = ids.groupBy(number.alias("number")).agg(F.bit_or(bit).alias("word"))
    every = ids.sparkSession.range(bits // 64).select(F.col("id").cast("int").alias("number")).join(words, "number", "left")
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("number", F.coalesce("word", F.lit(0)).alias("word")))), lambda w: w["word"]).alias("words"))


def bit_of(value: Column, bits: int) -> tuple[Column, Column]:
    """Where a value's bit lies: the number of the long, and the long with that bit alone."""
    position = F.pmod(F.xxhash64(value), F.lit(bits))
    return F.floor(position / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))


def marked_texts(documents: DataFrame, trusted_ids: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``text`` and ``is_trusted`` (0 or 1) of every document.

    A bitmap of hashed ids, of a fixed size, tells most documents apart where
    they are read. Only texts whose id may be trusted move, to be joined to the
    ids themselves; there are too many ids to send to every task.
    """
    trusted = trusted_ids.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("id")).where("id is not null").distinct()
    number, bit = bit_of(F.col("doc_id"), bits)
    may_be_trusted = F.col("doc_id").isNotNull() & (F.get(hashed_ids(trusted, bits).scalar(), number).bitwiseAND(bit) != 0)
    texts = documents.select("doc_id", "text")
    asked = texts.where(may_be_trusted).join(trusted.hint("merge"), F.col("doc_id") == F.col("id"), "left")
    return texts.where(~may_be_trusted).select("text", F.lit(0).cast("long").alias("is_trusted")).unionByName(
        asked.select("text", F.col("id").isNotNull().cast("long").alias("is_trusted"))
    )


def ngram_weights(documents: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS,
                  pseudo_count: float = PSEUDO_COUNT) -> DataFrame:
    """One row: ``weights``, the log ratio of trusted to corpus frequency of each bucket.

    ``trusted_ids`` has the ``doc_id`` of trusted documents, however many.
    Without trusted documents, or in an empty corpus, every weight is zero.
    """
    grams = marked_texts(documents, trusted_ids).select("is_trusted", F.explode(F.flatten(ngrams(F.col("text"), buckets, F.array))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.sum("is_trusted").alias("trusted"))
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    gathered = every.join(counts, "bucket", "left").agg(
        F.sum("corpus").alias("all_corpus"), F.sum("trusted").alias("all_trusted"),
        F.sort_array(F.collect_list(F.struct("bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("corpus", "trusted"))))).alias("counts"),
    )
    share = F.col("all_trusted") / F.col("all_corpus")
    return gathered.select(F.transform("counts", lambda n: F.when(
        F.col("all_trusted") > 0,
        F.log((n["trusted"] + pseudo_count * share) / ((n["corpus"] + pseudo_count) * share)),
    ).otherwise(0.0)).alias("weights"))


def apply_quality_rules(documents: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS,
                        pseudo_count: float = PSEUDO_COUNT, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """All rows and columns of ``documents`` plus one struct column, ``rules``; an input column of that name is replaced.

    Its fields: ``n_words``, the counts of ``text_shape``, ``n_repeat_words``,
    ``base_failed``, ``log_ratio`` (mean over n-grams; 0 for a text without
    any) and ``kept``. Null and empty texts have no words, so the base rules
    reject them. Equal texts always get equal results.
    """
    weights = ngram_weights(documents, trusted_ids, buckets, pseudo_count)
    documents = documents.drop("rules")
    text = F.col("_row.text")
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words"),
    ))
    weight = lambda one, pair: F.get("_weights", one) + F.get("_weights", pair)
    log_ratio = let(ngrams(text, buckets, weight), lambda x: F.coalesce(
        F.aggregate(x, F.lit(0.0), lambda total, w: total + w) / F.nullif(2 * F.size(x), F.lit(0)), F.lit(0.0)
    ))
    shape = text_shape(text)
    scored = documents.select(F.struct("*").alias("_row")).withColumn("_weights", weights.scalar()).withColumn("_counted", counted).withColumn("_log_ratio", log_ratio)
    n_words, n_repeat = F.col("_counted.n_words"), F.col("_counted.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    return scored.select("_row.*", F.struct(
        n_words.alias("n_words"), F.col("_counted.word_chars").alias("word_chars"), *(c.alias(name) for name, c in shape.items()), n_repeat.alias("n_repeat_words"),
        base_failed.alias("base_failed"), F.col("_log_ratio").alias("log_ratio"),
        (~base_failed & (F.col("_log_ratio") >= min_log_ratio)).alias("kept"),
    ).alias("rules"))
