"""A toxicity classifier that doesn't hold mentions of groups against a text.

The classifier is a logistic regression over how often words and beginnings of
words occur in a text; the beginnings stand for words that are inflected. Insults
often stand next to names of groups, so a plain model learns to distrust the
names. Here each labelled text that has an identity term is also looked at with
the term swapped for others of its kind, and a change of score is penalised.
What remains is evidence that holds whoever is spoken of.

Words to learn from are chosen by how strongly their document frequencies
differ between the labels. Lasso then keeps those that explain labels beyond
the others, and a last fit sets their weights. Fitting uses a bounded number of
labelled documents; scoring is spread over all rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 7)
MAX_FEATURES, MIN_DOCUMENTS = 2000, 5
LASSO, RIDGE, SWAP_PENALTY, STEPS = 0.002, 1e-4, 10.0, 600
#: One in so many words counts as often; beyond that, a word says no more.
OFTEN = 50
TOXIC = 0.7

#: Terms that name people in English, German, French and Spanish, by kind; a term may be swapped for any other of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic"), ("old", "young"),
    # German
    ("christ", "muslim", "jude", "hindu", "buddhist", "atheist"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische"),
    ("schwarze", "weiße", "asiatische", "afrikanische", "europäische"),
    ("schwul", "lesbisch", "heterosexuell", "bisexuell", "transgeschlechtlich"), ("schwule", "lesben", "heterosexuelle", "bisexuelle"),
    ("frauen", "männer"), ("frau", "mann"), ("weiblich", "männlich"),
    ("einwanderer", "flüchtlinge", "ausländer", "bürger"),
    ("blind", "taub", "gehörlos", "behindert", "autistisch"), ("alt", "jung"), ("alte", "junge"),
    # French
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("noir", "blanc", "asiatique", "africain", "européen"), ("noirs", "blancs", "asiatiques", "africains", "européens"),
    ("gay", "lesbienne", "hétérosexuel", "bisexuel", "transgenre"),
    ("femmes", "hommes"), ("femme", "homme"), ("féminin", "masculin"),
    ("immigrés", "réfugiés", "étrangers", "citoyens"),
    ("aveugle", "sourd", "handicapé", "autiste"), ("vieux", "jeune"),
    # Spanish
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("negro", "blanco", "asiático", "latino", "africano", "europeo"), ("negros", "blancos", "asiáticos", "latinos", "africanos", "europeos"),
    ("gay", "lesbiana", "heterosexual", "bisexual", "transgénero"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("femenino", "masculino"),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos"),
    ("ciego", "sordo", "discapacitado", "autista"), ("viejo", "joven"),
)


def features_of(word: str) -> set[str]:
    """A word and its beginnings, which end with an asterisk."""
    return {word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))}


class KnownWords(dict):
    """Features in use, by word; filled as words come up and emptied when large."""

    def __init__(self, used):
        super().__init__()
        self.used = frozenset(used)

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = tuple(sorted(features_of(word) & self.used))
        return found

    def frequencies(self, text: str | None) -> dict[str, float]:
        """How often each feature in use occurs in a text, from 0 (left out) to 1."""
        words, counts = Counter(WORD.findall((text or "").lower())), defaultdict(int)
        for word, n in words.items():
            for feature in self[word]:
                counts[feature] += n
        return {feature: min(1.0, OFTEN * n / words.total()) for feature, n in sorted(counts.items())}


@dataclass
class WordWeights:
    bias: float
    weights: dict[str, float]

    def scorer(self):
        """A function from text to the probability of label 1; that of an empty text follows from the bias."""
        known = KnownWords(self.weights)

        def score(text: str | None) -> float:
            return float(1 / (1 + np.exp(-self.bias - sum(x * self.weights[f] for f, x in known.frequencies(text).items()))))

        return score


def swaps(row: dict[str, float], identity_terms=IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each identity term of a text with each term it could be swapped for."""
    return [(term, other) for kind in identity_terms for term in kind if term in row for other in kind if other not in row]


def fit_weights(rows: list[dict[str, float]], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY, identity_terms=IDENTITY_TERMS) -> WordWeights:
    """Fit on the frequencies of features and on labels; both labels weigh the same. With one label only, scores are constant."""
    if len(set(labels.tolist())) < 2:
        return WordWeights({0: -5.0, 1: 5.0}.get(int(labels[0]), 0.0) if len(labels) else 0.0, {})
    vocabulary = sorted(set().union(*rows))
    pairs = [(features_of(term), features_of(other)) for row in rows for term, other in swaps(row, identity_terms)]
    place = {w: i for i, w in enumerate(vocabulary)}
    column = np.array([place[f] for row in rows for f in row], int)
    value = np.array([x for row in rows for x in row.values()], float)
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    moved = [(i, place[f], 1.0 if f in new else -1.0) for i, (gone, new) in enumerate(pairs) for f in sorted(gone ^ new) if f in place]
    pair, feature, sign = (np.array(x, kind) for x, kind in zip(zip(*moved) if moved else ((), (), ()), (int, int, float)))
    importance = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    size = len(vocabulary)

    def descend(free: np.ndarray, lasso: float, ridge: float) -> tuple[float, np.ndarray]:
        """Accelerated proximal gradient steps over the words in ``free``."""
        longest = np.bincount(row_of, free[column] * value ** 2, len(rows)).max()
        rate = 1 / (0.25 * (1 + longest) + ridge + 2 * (1 + len(BEGINNINGS)) * swap_penalty * (len(pairs) > 0))
        w, b, ahead_w, ahead_b, t = np.zeros(size), 0.0, np.zeros(size), 0.0, 1.0
        for _ in range(STEPS):
            margin = ahead_b + np.bincount(row_of, value * ahead_w[column], len(rows))
            error = importance * (1 / (1 + np.exp(-margin)) - labels)
            slope = np.bincount(column, value * error[row_of], size) + ridge * ahead_w
            if len(pairs):
                change = swap_penalty / len(pairs) * np.bincount(pair, sign * ahead_w[feature], len(pairs))
                slope += np.bincount(feature, sign * change[pair], size)
            stepped = (ahead_w - rate * slope) * free
            stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * lasso, 0)
            next_b, next_t = ahead_b - rate * error.sum(), (1 + (1 + 4 * t * t) ** 0.5) / 2
            ahead_w, ahead_b = stepped + (t - 1) / next_t * (stepped - w), next_b + (t - 1) / next_t * (next_b - b)
            w, b, t = stepped, next_b, next_t
        return b, w

    _, chosen = descend(np.ones(size, bool), LASSO, 0.0)
    bias, weights = descend(chosen != 0, 0.0, RIDGE)
    return WordWeights(float(bias), {w: float(x) for w, x in zip(vocabulary, weights) if x})


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int, swap_penalty: float = SWAP_PENALTY) -> WordWeights:
    """Fit on the documents named by ``labels`` (``doc_id``, ``label`` 0 or 1), at most ``max_rows`` of them."""
    labels = labels.where("label in (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def distinct_features(texts: pa.Array) -> pa.Array:
        words = (set(WORD.findall((t.as_py() or "").lower())) for t in texts)
        return pa.array([sorted(set().union(*map(features_of, w))) for w in words], pa.list_(pa.string()))

    def frequencies(texts: pa.Array) -> pa.Array:
        known = KnownWords(used)
        return pa.array([list(known.frequencies(t.as_py()).items()) for t in texts], pa.map_(pa.string(), pa.float64()))

    chosen = documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "label")), "doc_id")
    totals = chosen.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("label").alias("all")).first()
    found = chosen.select("label", F.explode(F.arrow_udf(distinct_features, "array<string>")("text")).alias("feature")).groupBy("feature").agg(F.sum("label").alias("t"), F.count("label").alias("n"))
    odds = lambda n, total: F.log((n + 0.5) / (total - n + 0.5))
    spread = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("n") - F.col("t") + 0.5))
    difference = F.abs(odds(F.col("t"), totals["toxic"]) - odds(F.col("n") - F.col("t"), totals["all"] - totals["toxic"])) / spread
    telling = [r["feature"] for r in found.where(F.col("n") >= MIN_DOCUMENTS).orderBy(difference.desc(), "feature").limit(MAX_FEATURES).collect()]
    used = {*telling, *(term for kind in IDENTITY_TERMS for term in kind)}
    rows = chosen.select("label", F.arrow_udf(frequencies, "map<string, double>")("text").alias("x")).collect()
    return fit_weights([r["x"] for r in rows], np.array([r["label"] for r in rows], int), swap_penalty)


def with_toxicity(documents: DataFrame, model: WordWeights) -> DataFrame:
    """``documents`` plus ``toxicity``, from 0 to 1; null scores as the empty text. It depends on the text alone."""

    def score(texts: pa.Array) -> pa.Array:
        of = model.scorer()
        return pa.array([of(t.as_py()) for t in texts], pa.float64())

    return documents.withColumn("toxicity", F.arrow_udf(score, "double")("text"))
