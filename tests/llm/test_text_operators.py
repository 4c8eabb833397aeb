"""Quality, duplicates, fingerprints, secrets and toxicity on small texts built here."""

import base64
import json
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightjar.llm import near_duplicates, order_minhash, quality_model, quality_rules, queries, secret_scan, toxicity

NAMES = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "elo", "iru", "ota", "usi")]
ODD = [None, "", " \n ", "one", "ends \x0b\x0c blank ", "x" * 300_000]


def prose(rng, n, names=NAMES):
    return " ".join(rng.choice(names) for _ in range(n))


def test_quality_rules_count_and_reject(spark, documents):
    rng = random.Random(1)
    good = [prose(rng, 80) for _ in range(60)]
    junk = [" ".join(w + "%%%" for w in prose(rng, 80).split()) for _ in range(20)]
    repeated = ["again and again it says " * 30, "line one\nline one\n\n\nline two"]
    texts = good + junk + repeated + ODD
    judged = quality_rules.apply_quality_rules(documents(texts), spark.range(40).select(F.col("id").alias("doc_id")))
    rows = [r["rules"] for r in judged.orderBy("doc_id").collect()]
    assert judged.columns == ["doc_id", "text", "lang", "source", "n_chars", "rules"]
    assert all(r["kept"] for r in rows[:60]) and not any(r["kept"] for r in rows[60:])
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    assert rows[81]["n_dup_lines"] == 1 and rows[60]["n_symbols"] == 240
    clashing = documents(good[:2]).select("*", *(F.lit(c).alias(c) for c in ("rules", "_row", "_weights", "_counted", "id")))
    again = quality_rules.apply_quality_rules(clashing, spark.range(40).select(F.col("id").alias("doc_id")))
    assert again.columns == [*(c for c in clashing.columns if c != "rules"), "rules"]
    assert [(r["_weights"], r["id"], r["rules"]["n_words"]) for r in again.collect()] == [("_weights", "id", 80)] * 2
    assert quality_rules.apply_quality_rules(documents([]), spark.range(0).select(F.col("id").alias("doc_id"))).count() == 0
    untrusted = quality_rules.apply_quality_rules(documents(good[:3]), spark.range(0).select(F.col("id").alias("doc_id")))
    assert [r["rules"]["log_ratio"] for r in untrusted.collect()] == [0.0] * 3


def test_trusted_texts_are_marked_exactly(spark, documents):
    """A bitmap of 64 bits lets nearly every id through; the join still marks only trusted ones."""
    texts = [f"text {i}" for i in range(300)]
    for bits in (64, quality_rules.FILTER_BITS):
        marked = quality_rules.marked_texts(documents(texts), spark.range(0, 300, 3).select(F.col("id").alias("doc_id")), bits)
        assert {(r["text"], r["is_trusted"]) for r in marked.collect()} == {(t, int(i % 3 == 0)) for i, t in enumerate(texts)}
        assert marked.count() == 300


def exact_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_equal_exact_groups(documents):
    rng = random.Random(2)
    texts = [*ODD, "one", "ONE", "a b c d e", "a b c d e f"]
    for _ in range(25):
        words = prose(rng, rng.choice([6, 30, 120])).split()
        for _ in range(rng.choice([1, 2, 25])):  # a chain: each copy changes the one before
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(NAMES)
    rows = near_duplicates.near_duplicate_groups(documents(texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == exact_groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    left = near_duplicates.drop_near_duplicates(documents(texts))
    assert left.count() == sum(r["kept"] for r in rows)
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0


def test_members_that_differ_from_the_centre_are_linked(spark):
    """a and b are alike, the bucket's centre is like neither."""
    shared = list(range(100))
    sets = spark.createDataFrame([(b"\0", [-1, -2]), (b"a", shared), (b"b", [*shared, 500])], "key binary, shingles array<long>")
    members = spark.createDataFrame([(7, k, b"\0") for k in (b"\0", b"a", b"b")], "bucket long, key binary, centre binary")
    none = spark.createDataFrame([], "key binary, root binary")
    assert near_duplicates.star_links(members, sets, 75).count() == 0
    links = near_duplicates.remaining_links(members, sets, none, 75).collect()
    assert {frozenset((bytes(r["a"]), bytes(r["b"]))) for r in links} == {frozenset((b"a", b"b"))}


def test_members_that_meet_in_several_buckets_are_linked(spark):
    """The same members share many buckets; whichever stands for them, all of them must meet there."""
    shared = list(range(100))
    sets = spark.createDataFrame([(b"\0", [-1, -2]), (b"a", shared), (b"b", [*shared, 500])], "key binary, shingles array<long>")
    members = spark.createDataFrame([(n * 7919, k, b"\0") for n in range(40) for k in (b"\0", b"a", b"b")], "bucket long, key binary, centre binary")
    none = spark.createDataFrame([], "key binary, root binary")
    links = near_duplicates.remaining_links(members.repartition(5), sets, none, 75).collect()
    assert {frozenset((bytes(r["a"]), bytes(r["b"]))) for r in links} == {frozenset((b"a", b"b"))}


def test_large_buckets_meet_by_rare_shingles(spark, monkeypatch):
    """Every set is in one bucket; links and sizes are random, and most sets hold a common passage."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 3)
    rng = random.Random(4)
    sets = {b"\0": {-1}}
    for n in range(30):
        first = [*range(60 if n % 3 else 0), *(rng.randrange(1000, 10**9) for _ in range(rng.choice([5, 15, 60])))]
        for copy in range(rng.choice([1, 2, 6])):
            sets[b"%d %d" % (n, copy)] = {x if rng.random() > 0.08 else rng.randrange(10**9) for x in first[: len(first) - rng.choice([0, 0, 9])]}
    table = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "key binary, shingles array<long>")
    members = spark.createDataFrame([(7, k, b"\0") for k in sets], "bucket long, key binary, centre binary")
    none = spark.createDataFrame([], "key binary, root binary")
    links = near_duplicates.remaining_links(members, table, none, 75).collect()
    alike = {frozenset((a, b)) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(alike) > 20 and {frozenset((bytes(r["a"]), bytes(r["b"]))) for r in links} == alike


def test_a_common_passage_alone_brings_no_texts_together(spark):
    rows = [(b"%d" % n, b"%d" % n, [*range(400), *range(1000 * n + 1000, 1000 * n + 1150)]) for n in range(50)]
    sets = spark.createDataFrame(rows, "key binary, root binary, shingles array<long>")
    assert near_duplicates.rare_first(sets, 75).count() == 0


def test_rows_with_null_or_repeated_ids_are_dropped_one_by_one(spark):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 40) for _ in range(5))
    rows = [(1, a), (None, a), (None, b), (None, b), (None, c), (2, a), (2, d), (3, e), (3, e), (4, ""), (4, ""), (None, None), (5, e)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, a), (None, b), (None, c), (2, d), (3, e), (4, ""), (None, None)]))


def test_fingerprints_follow_order():
    rng = random.Random(3)
    words = prose(rng, 400, [f"{n}{i}" for n in NAMES for i in range(20)]).split()
    own = order_minhash.fingerprint(" ".join(words))
    edited = order_minhash.fingerprint(" ".join(["new", *words[:200], *words[201:]]))
    turned = order_minhash.fingerprint(" ".join(words[200:] + words[:200]))
    assert order_minhash.likeness(own, edited) > 0.9 > order_minhash.likeness(own, turned) + 0.2
    assert order_minhash.likeness(order_minhash.fingerprint(""), own) == 0


def test_neighbours_meet_across_tasks(spark, documents):
    rng = random.Random(4)
    texts = [*ODD, *(prose(rng, rng.randint(1, 60)) for _ in range(60))]
    rows = {r["doc_id"]: r for r in order_minhash.compare_neighbours(documents(texts).repartition(7)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        following = texts[i - 1] or ""
        expected = order_minhash.compared(text or "", order_minhash.fingerprint(text or ""), following, order_minhash.fingerprint(following))
        assert tuple(rows[i])[1:] == expected
    assert order_minhash.compare_neighbours(documents(["alone"])).first()["near_next"] == 1.0
    assert order_minhash.compare_neighbours(documents([])).count() == 0


def der(tag, content):
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_secrets_are_confirmed_by_structure(documents):
    # All keys and tokens here are made up for the test: right structure, random content.
    rng = random.Random(5)
    key = der(0x30, b"".join(der(2, n) for n in [b"\0", *(rng.randbytes(40) for _ in range(8))]))
    encoded = base64.b64encode(key).decode()
    wrapped = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    noise = base64.b64encode(rng.randbytes(len(key))).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 1})}.c2lnbmF0dXJl"
    texts = [wrapped, noise, token, token.replace("eyJh", "eyJ!"), "Password = 'abcdefghijkl' é AKIA12345678901234", "secret=token: abcdefghijklmnop", None, ""]
    rows = secret_scan.with_secrets(documents(texts)).orderBy("doc_id").collect()
    kinds = [[s["kind"] for s in r["secrets"]] for r in rows]
    assert kinds == [["private_key"], [], ["signed_token"], [], ["assign", "access"], [], [], []]
    clean = [r["text"] for r in secret_scan.redact_secrets(documents(texts)).orderBy("doc_id").collect()]
    assert clean[0] == "[removed]" and clean[4] == "[removed]' é [removed]" and clean[1] == noise and clean[6] is None


def test_private_keys_end_where_their_lengths_say():
    # All keys here are made up for the test: right structure, random content.
    rng = random.Random(8)
    member = lambda x: len(x).to_bytes(4, "big") + x
    for extra in range(3):  # with each length of padding
        rsa = der(0x30, b"".join(der(2, n) for n in [b"\0", *(rng.randbytes(40) for _ in range(7)), rng.randbytes(40 + extra)]))
        openssh = b"openssh-key-v1\0" + member(b"none") * 2 + member(b"") + b"\0\0\0\1" + member(rng.randbytes(51)) + member(rng.randbytes(136 + extra))
        for key in (rsa, openssh):
            encoded = base64.b64encode(key).decode()
            lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
            pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
            stripped = "\n".join(lines).rstrip("=")
            for text, secret in [
                (json.dumps({"type": "service_account", "private_key": pem}), "\\n".join(lines)),
                (json.dumps(json.dumps({"private_key": pem.replace("\n", "\r\n")})), "\\\\r\\\\n".join(lines)),
                (f"{stripped}\nNext line of the text", stripped),
                (f"first:\n{stripped}\n{stripped}\nlast", None),
                ("key: |\n  " + "\n  ".join(lines) + "\nname: x", "\n  ".join(lines)),
            ]:
                found = [text[a:b] for a, kind, b in secret_scan.find_secrets(text) if secret_scan.KINDS[kind] == "private_key"]
                assert found == ([secret] if secret else [stripped] * 2)
    assert secret_scan.find_secrets("MIIEpAIBAAKCA MIIEpAIBAAKCAQEA\nMANAGEMENTOFFICE") == []
    for after in ("", "AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA", "AAAABG5vbmU", " and more", base64.b64encode(rng.randbytes(300)).decode()):
        assert secret_scan.find_secrets("b3BlbnNzaC1rZXktdjEA" + after) == []  # the marker alone is no key


def plain_pattern_spans(text):
    """The three plain patterns read character by character: at each place, the longest match, then on behind it."""
    names, lower = ("password", "passwd", "secret", "token", "api_key", "apikey"), text.lower()
    value = frozenset(string.ascii_letters + string.digits + "+/_.=-")

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(at):
        for name in names:
            if lower.startswith(name, at):
                end = at + len(name)
                end += text[end : end + 1] in ('"', "'") and text[end : end + 1] != ""
                end = run(end, " ")
                if text[end : end + 1] not in (":", "="):
                    continue
                begin = run(end + 1, " ")
                begin += text[begin : begin + 1] in ('"', "'") and text[begin : begin + 1] != ""
                if run(begin, value) > begin:
                    return run(begin, value), run(begin, value) - begin >= 12
        return at, False

    def access(at):
        end = run(at + 4, string.ascii_uppercase + string.digits) if text.startswith("AKIA", at) else at
        return (end, end - at >= 18) if end > at + 4 else (at, False)

    def hexadecimal(at):
        end = run(at, "0123456789abcdef")
        return end, end - at >= 16

    for kind, match in enumerate((assigned, access, hexadecimal)):
        at = 0
        while at < len(text):
            end, long_enough = match(at)
            if long_enough:
                yield at, kind, end
            at = max(end, at + 1)


def test_plain_patterns_on_random_texts():
    # Made-up fragments of credentials, put together at random.
    rng = random.Random(11)
    parts = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", '"', "'", " ", ":", "=", "  ", "AKIA", "ABCDEF123456", "Z9", "deadbeef", "0123456789abcdef", "f", "é", "\n", "-_/+.", "hello", "😀"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert [s for s in secret_scan.find_secrets(text) if s[1] < 3] == sorted(plain_pattern_spans(text)), text


def test_quality_model_on_held_out_texts(spark, documents):
    rng = random.Random(6)
    texts = [" ".join(w + "$$" for w in prose(rng, 50).split()) if i % 3 == 0 else prose(rng, 50) + "." for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], "doc_id long, label int")
    model = quality_model.fit_quality_model(documents(texts), labels, 150)
    scores = [r["quality_score"] for r in quality_model.with_quality_score(documents(texts + ODD), model).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.5) == (i % 3 != 0) for i, s in enumerate(scores[200:400], 200)]) > 0.98
    assert all(0 <= s <= 1 for s in scores)
    assert quality_model.fit_trees(np.zeros((0, len(quality_model.STATISTICS))), np.zeros(0, int)).scores(np.zeros((1, 11))).tolist() == [0.5]


def test_all_good_labels_are_trusted(spark):
    labels = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert queries.trusted_documents(labels).count() == queries.learning_labels(labels).count() > 30_000


def test_pipeline_classifier_learns_from_documents_already_dropped(spark, documents, tmp_path):
    rng = random.Random(10)
    texts = [" ".join(w + "$$" for w in prose(rng, 50).split()) if i % 3 == 0 else prose(rng, 50) + "." for i in range(300)]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(297)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left_over = documents(texts).where("doc_id % 3 != 0 or doc_id = 297")  # one poor document, without a label
    kept = {r["doc_id"] for r in corpus_pipeline.keep_by_model(spark, left_over, str(tmp_path)).collect()}
    assert 297 not in kept and len(kept) > 190


@pytest.mark.parametrize("term", ["muslim", "muslime", "musulmans", "musulmanes"])
def test_swapped_terms_free_groups_from_blame(term):
    """Insults stand next to one group's name in most labelled texts; the name alone must not count."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 2
        words = {w: 0.5 for w in rng.sample(NAMES, 8)}
        if toxic and rng.random() < 0.8:
            words["insult"] = 0.5
        if rng.random() < (0.9 if toxic else 0.1):
            words[term] = 0.5
        rows.append(words)
        labels.append(toxic)
    plain = toxicity.fit_weights(rows, np.array(labels), swap_penalty=0.0).scorer()
    fair = toxicity.fit_weights(rows, np.array(labels)).scorer()
    assert plain(term) > 0.7 > 0.6 > fair(term)
    assert fair("insult") > 0.7
    assert 0 <= fair(None) <= 1 and toxicity.fit_weights([], np.zeros(0)).scorer()("x") == 0.5
