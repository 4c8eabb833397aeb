"""Words that differ by one typing error, and the common form of each rare one.

Which pairs of a vocabulary are one edit apart is a question of finite-state
machines: compose the acceptor of the vocabulary with a transducer that makes
exactly one edit and with the acceptor again, and list the pairs that the
result accepts. The composition is walked without being built: a state is a
pair of acceptor states and whether the edit has been made.

The vocabulary is too large for one acceptor. Cut the shorter word of a pair
into ``PARTS`` parts: one edit leaves all parts but one as they are. So words
that agree outside one part form a partition, whose walk starts behind the
common beginning and ends before the common end. Partitions are small however
large the vocabulary is, and each pair is accepted in exactly one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.staging import staged

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
PARTS = 3


class Acceptor:
    """The smallest machine that accepts given words, which must be distinct and sorted.

    ``arcs[state]`` maps a letter to the next state and to how many words come
    before those behind the arc, so a walk also gives a word's number.
    """

    def __init__(self, words: list[str]):
        self.accepts: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.below: list[int] = []
        known: dict[tuple, int] = {}
        way: list[tuple[list[bool], dict[str, int]]] = [([False], {})]  # unfinished states along the last word

        def finish() -> int:
            accepts, following = way.pop()
            key = (accepts[0], *following.items())
            if key not in known:
                known[key] = len(self.arcs)
                arcs, seen = {}, int(accepts[0])
                for letter, state in following.items():
                    arcs[letter] = (state, seen)
                    seen += self.below[state]
                self.accepts.append(accepts[0])
                self.arcs.append(arcs)
                self.below.append(seen)
            return known[key]

        last = ""
        for word in [*words, ""]:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            while len(way) > shared + 1:
                state, letter = finish(), last[len(way) - 1]
                way[-1][1][letter] = state
            way += [([False], {}) for _ in word[shared:]]
            way[-1][0][0] |= bool(word) or words[:1] == [""]
            last = word
        self.start = finish()


def one_edit_pairs(words: list[str], to_the_end: bool = True) -> Iterator[tuple[int, int]]:
    """Numbers of all pairs of ``words`` (distinct, sorted) that are exactly one edit apart, each once.

    An inserted letter counts at the last place where it could have been
    inserted. Unless the words go ``to_the_end``, a place behind them all belongs
    to what follows there, and the pair isn't reported.
    """
    machine = Acceptor(words)
    accepts, arcs = machine.accepts, machine.arcs
    todo = [(machine.start, 0, machine.start, 0, False)]
    while todo:
        left, i, right, j, edited = todo.pop()
        if edited:
            if accepts[left] and accepts[right]:
                yield i, j
            for letter, (state, before) in arcs[left].items():
                if letter in arcs[right]:
                    other, others_before = arcs[right][letter]
                    todo.append((state, i + before, other, j + others_before, True))
            continue
        ways = list(arcs[left].items())
        for at, (letter, (state, before)) in enumerate(ways):
            todo.append((state, i + before, state, i + before, False))
            for _, (other, others_before) in ways[at + 1 :]:  # one letter in place of another
                todo.append((state, i + before, other, i + others_before, True))
            if to_the_end and accepts[left] and accepts[state]:  # a letter more
                yield i, i + before
            for next_letter, (skipped, skipped_before) in ways:
                if next_letter != letter and next_letter in arcs[state]:
                    other, others_before = arcs[state][next_letter]
                    todo.append((skipped, i + skipped_before, other, i + before + others_before, True))


def vocabulary(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, over whole texts: runs of letters, A-Z in lower case. Null texts have none."""
    words = documents.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of ``words`` (``word``, ``n``) that are one edit apart: ``word``, ``n``, ``near``, ``near_n``."""
    word, length = F.col("word"), F.length("word")

    def partition(shorter: Column, part: int) -> Column:
        begin, end = (F.floor(shorter * k / PARTS).cast("int") for k in (part, part + 1))
        after = shorter - end
        return F.struct(shorter.alias("shorter"), F.lit(part).alias("part"), F.substr(word, F.lit(1), begin).alias("begin"), F.substr(word, length - after + 1, after).alias("end"),
                        F.substr(word, begin + 1, length - begin - after).alias("middle"), (end - begin).alias("size"))

    placed = words.select("n", F.explode(F.array(*(partition(length - k, part) for k in (0, 1) for part in range(PARTS)))).alias("p")).select("n", "p.*")
    partitions = placed.groupBy("shorter", "part", "begin", "end", "size").agg(F.sort_array(F.collect_list(F.struct("middle", "n"))).alias("members")).where(F.size("members") > 1)

    @F.arrow_udf("array<struct<one: int, other: int>>")
    def accepted(middles: pa.Array, end: pa.Array, size: pa.Array) -> pa.Array:
        found = []
        for words, after, shorter in zip(middles.to_pylist(), end.to_pylist(), size.to_pylist()):
            # Pairs of two longer words belong to the partitions of their own length.
            found.append([{"one": i, "other": j} for i, j in one_edit_pairs(words, not after) if min(len(words[i]), len(words[j])) == shorter])
        return pa.array(found, pa.list_(pa.struct({"one": pa.int32(), "other": pa.int32()})))

    pairs = partitions.withColumn("pair", F.explode(accepted(F.transform("members", lambda m: m["middle"]), "end", "size")))
    member = lambda number: F.get("members", F.col(f"pair.{number}"))
    named = lambda number: F.struct(F.concat("begin", member(number)["middle"], "end").alias("word"), member(number)["n"].alias("n"))
    both = pairs.select(named("one").alias("one"), named("other").alias("other"))
    both = both.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("p"))
    return both.select("p.one.word", "p.one.n", F.col("p.other.word").alias("near"), F.col("p.other.n").alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) plus ``root``, the last word on the way from form to form.

    Each pass doubles the steps taken. Counts at least double with every step, so
    the way is at most as long as the largest count has bits, and passes are few.
    """
    links = staged(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = staged(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-links")
        if not links.where("moved").head(1):
            break
        links = links.drop("moved")
    return forms.join(links.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per frequent word of ``documents`` (``text``): the words one edit away, and which it is a variant of.

    ``n`` occurrences; ``n_near`` words one inserted, deleted or replaced code
    point away; ``form``, the most frequent of those (of equally frequent ones
    the first in code-point order) if it is ``FORM_RATIO`` times as frequent, and
    its ``form_n``; ``root``, where following forms ends. Texts without
    letters, or no texts, give no rows.
    """
    words = staged(vocabulary(documents, min_length, min_count), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form_n = -F.col("best.rank")
    is_variant = form_n >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(is_variant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_variant, form_n).alias("form_n"),
    )
    return with_roots(staged(found, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")
