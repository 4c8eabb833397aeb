"""Pairs one edit apart and their forms equal comparing all words with all."""

import random
import re
from collections import Counter

from nightjar.llm.spelling_variants import one_edit_pairs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_pairs_of_the_composed_machine():
    rng = random.Random(1)
    for _ in range(300):
        words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(0, 5))) for _ in range(rng.randint(0, 30))})
        to_the_end = rng.random() < 0.5
        expected = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words[:i]) if one_edit(a, b)]
        if not to_the_end:
            expected = [(i, j) for i, j in expected if len(words[i]) == len(words[j]) or not words[i].startswith(words[j])]
        assert sorted(tuple(sorted(p, reverse=True)) for p in one_edit_pairs(words, to_the_end)) == expected


def compared(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])


def test_forms_equal_comparing_all_words(documents):
    rng = random.Random(2)
    texts = [None, "", "12 !", "Éclat éclat ÉCLAT éclair ", *["y" * 40_000 + " " + "y" * 39_999] * 3, *["chain chai chainn chainnn"] * 3, "chainn " * 6, "chain " * 20]
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(4, 11))) for _ in range(60)]
    for _ in range(400):
        word = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "É", "b"])
        texts.append(" ".join(["".join(word)] * rng.randint(1, 9)))
    got = [tuple(r) for r in spelling_variants(documents(texts)).collect()]
    assert sorted(got) == sorted(compared(texts)) and len(got) > 100
    assert any(r[1] and r[1] != r[2] for r in got)
    assert spelling_variants(documents([])).count() == 0
