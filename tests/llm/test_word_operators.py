"""Exact duplicates, phrases and spelling variants against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from circulation.llm import exact, phrases, spellings

DOCS = "doc_id long, text string, lang string"


def _close(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)):] == long[same + 1:]


# --- exact duplicates ---------------------------------------------------------

def test_copies_are_merged_whatever_their_white_space(spark, tmp_path):
    rng = random.Random(5)
    texts = ["ab c", "a\tbc", "abc", "ab c", "", None, " \n", "x" * 100_000, "x" * 99_999 + " x"]
    rows = [(i, rng.choice(texts), "en") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {}
    for text, members in groups.items():
        for _, doc_id in members:
            keep = min(members)[1]
            expected[doc_id] = (keep, len(members), doc_id == keep,
                                hashlib.sha256(text.encode()).digest())
    got = exact.mark_duplicates(docs, str(tmp_path / "a")).collect()
    assert len(got) == len(rows)
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in got} == expected


def test_missing_and_repeated_ids_keep_one_row_of_a_text(spark, tmp_path):
    rows = [(None, "a", 1)] * 3 + [(7, "a", 1)] * 2 + [(None, "b", 1)] * 2 + [(7, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = exact.mark_duplicates(docs, str(tmp_path / "a")).collect()
    assert len(got) == 8
    kept = Counter((r.doc_id, bytes(r.digest)) for r in got if r.kept)
    assert kept == {(i, hashlib.sha256(t).digest()): 1 for i, t in ((7, b"a"), (None, b"b"), (7, b"c"))}
    assert exact.mark_duplicates(docs.limit(0), str(tmp_path / "b")).count() == 0


def test_different_texts_with_one_digest_are_not_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact, "digest", lambda content: b"same")
    docs = spark.createDataFrame([(1, "a", "en"), (2, "b", "en")], DOCS)
    with pytest.raises(Exception, match="two different texts share a digest"):
        exact.mark_duplicates(docs, str(tmp_path / "a"))


# --- phrases ------------------------------------------------------------------

def _phrase_counts(rows):
    counts = Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            counts[lang or "und", ""] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[i:i + size])] += 1
    return counts


def _texts(count, seed=3):
    rng = random.Random(seed)
    words = ["Ab", "ab", "É", "é", "c d", "e-f", "\x1c", "g", "h", "i"]
    return [(i, "".join(rng.choice(words) + rng.choice("      \t\t.\n,") for _ in range(rng.randrange(60))),
             rng.choice(["en", "fr", None])) for i in range(count)] + [(None, None, None), (1, "", "en")]


@pytest.mark.parametrize("shards, bits", [(1, 1 << 20), (2, 1 << 20), (3, 1 << 20), (2, 64)])
def test_phrase_counts_are_those_of_a_full_count(spark, tmp_path, shards, bits):
    rows = _texts(120)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    expected = {k: n for k, n in _phrase_counts(rows).items() if n >= 9}
    got = phrases.frequent_phrases(docs, str(tmp_path / "a"), 9, shards, bits).collect()
    assert len(got) == len(expected)
    assert {(r.lang, r.phrase): r.n for r in got} == expected


def test_collocations_equal_a_plain_search(spark, tmp_path):
    rows = _texts(150, seed=8)
    counts = _phrase_counts(rows)
    frequent = {k: n for k, n in counts.items() if n >= 6 and " " in k[1]}
    expected = defaultdict(list)
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        longer = [n for (other, p), n in frequent.items() if other == lang and
                  len(p.split(" ")) > len(words) and f" {phrase} " in f" {p} "]
        if not any(100 * n >= 80 * a for n in longer):
            score, _, left, right = min(cuts)
            expected[lang].append((-score, -a, phrase.encode(), left, right, counts[lang, ""]))
    want = {(lang, i, p.decode(), -a, left, right, n, -score) for lang, found in expected.items()
            for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:40], 1)}
    counted = phrases.frequent_phrases(spark.createDataFrame(rows, DOCS), str(tmp_path / "a"), 6)
    got = phrases.top_collocations(phrases.score_collocations(counted, 6), 40).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10 ** 18
    counted = spark.createDataFrame(
        [("en", "", big), ("en", "a", big), ("en", "b", big - 1), ("en", "a b", big - 7)],
        "lang string, phrase string, n long")
    [row] = phrases.score_collocations(counted).collect()
    assert row.score == 2_000_000 * (big - 7) // (2 * big - 1)


def test_no_texts_hold_no_phrases(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    assert phrases.frequent_phrases(docs, str(tmp_path / "a")).count() == 0


# --- spelling variants --------------------------------------------------------

def test_every_word_one_edit_away_is_found(spark, tmp_path):
    rng = random.Random(4)
    words = {"".join(rng.choice("abÀé") for _ in range(rng.randrange(3, 8))) for _ in range(500)}
    words |= {"a" * 2000, "a" * 2001, "a" * 1000 + "b" + "a" * 999}
    counts = {word: int(10 ** rng.uniform(0.4, 5)) for word in sorted(words)}
    near = defaultdict(list)
    for a, b in combinations(counts, 2):
        if _close(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    expected = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    for symbols in (2, 8):
        got = spellings.group_spellings(vocabulary, str(tmp_path / f"{symbols}"), symbols=symbols)
        assert got.count() == len(expected) and {tuple(r) for r in got.collect()} == expected


def test_no_reduced_word_is_generated_twice():
    words = ["aabbaab", "aaaaaaa", "abcdefg", "a"]
    own, owner, codes = spellings.neighbourhood(words, 4)
    pairs = [*zip(owner.tolist(), codes.tolist()), *enumerate(own.tolist())]
    assert len(pairs) == len(set(pairs))


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(1, "Straße straße, STRASSE x-ray", "de"), (2, None, "de"),
                                  (3, "Ähre ähre strasse", None)], DOCS)
    got = {tuple(r) for r in spellings.word_counts(docs, 4, 1).collect()}
    assert got == {("straße", 2), ("strasse", 2), ("Ähre", 1), ("ähre", 1)}
    assert spellings.word_counts(docs.limit(0)).count() == 0
