"""Token files, packing, token counts, rules and classifiers on small made-up rows."""

import json
import math
import os
import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from circulation.llm import encoding, labels, packing, quality, rules, tokenids, toxicity, unigram
from circulation.llm.labels import Logistic

DOCS = "doc_id long, text string, start string, key int"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "Don't  stop,  now.\n\n New\tline ", "é" * 300,
             "<|endoftext|> is plain text", "a\x1cb \x1c c", "word " * 5000, "x" * 20_000, "¡Hola! 123,456."]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(encoding.tokenizer_file())


def _documents(spark, texts, ids=None):
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in zip(ids, texts)], DOCS)


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.END_ID]


def test_pieces_encode_like_whole_texts(tokenizer, spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    encoder = encoding.TextEncoder(encoding.read_spec(encoding.tokenizer_file()), cached_pieces=500)
    for text, ids in zip(texts + ODD_TEXTS, encoder.encode_all(texts + ODD_TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == _ids(tokenizer, text)[:-1]


def test_token_files_round_trip(tokenizer, spark, tmp_path):
    ids = [5, 3, None, 3, 8, 1, 0, 9, 2, 10, 11, 12]
    folder = str(tmp_path / "ids")
    manifest = tokenids.write_token_ids(_documents(spark, ODD_TEXTS, ids), folder,
                                        encoding.tokenizer_file(), documents_per_shard=4)
    rows = sorted(tokenids.read_token_ids(spark, folder).collect(), key=lambda r: r.start)
    assert len(manifest["shards"]) > 1
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: -1 if i is None else i)
    at = 0
    for row in rows:
        assert row.start == at
        at += row.n_tokens
    written = Counter((r.doc_id, bytes(r.ids)) for r in rows)
    assert written == Counter((i, np.array(_ids(tokenizer, t), "<u4").tobytes())
                              for i, t in zip(ids, ODD_TEXTS))
    assert tokenids.read_document(folder, 8).tolist() == _ids(tokenizer, ODD_TEXTS[4])
    assert tokenids.read_document(folder, 77) is None


def test_empty_tables(spark, tmp_path):
    none = _documents(spark, [])
    tokenids.write_token_ids(none, str(tmp_path / "a"), encoding.tokenizer_file())
    assert tokenids.read_token_ids(spark, str(tmp_path / "a")).count() == 0
    assert packing.pack_documents(none, str(tmp_path / "b"), encoding.tokenizer_file()).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert rules.fit_rules(none, labels).judge(rules.with_statistics(none)).count() == 0
    model = quality.train_quality(none, labels)
    assert none.select(model.score(none.text)).count() == 0
    model = toxicity.train_toxicity(none, labels, str(tmp_path / "c"))
    assert none.select(model.score(none.text)).count() == 0


def _check_plan(counts, capacity):
    """Every document has one place, and places neither overlap nor leave gaps."""
    filled, ranks = {}, {}
    for length, rank, sequence, sequences, copies, offset in packing.plan_sequences(counts, capacity):
        assert rank == ranks.get(length, 0)
        ranks[length] = rank + sequences * copies
        for s in range(sequence, sequence + sequences):
            filled.setdefault(s, []).extend((offset + c * length, length) for c in range(copies))
    assert ranks == {n: c for n, c in enumerate(counts) if c}
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


@pytest.mark.parametrize("seed", range(40))
def test_packing_plans_are_valid_and_tight(seed):
    chance = random.Random(seed)
    capacity = chance.choice([1, 2, 3, 7, 30, 100])
    counts = np.array([0] + [chance.choice([0, 0, 1, 2, 5, 40]) for _ in range(capacity)])
    used = _check_plan(counts, capacity)
    lengths = [n for n, c in enumerate(counts) for _ in range(c)]
    bound = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    assert bound <= used <= 11 / 9 * bound + 1


def test_packed_pieces_cover_every_document(tokenizer, spark, tmp_path):
    texts = ODD_TEXTS + ["tail"] * 30
    ids = list(range(len(texts) - 2)) + [7, None]
    rows = packing.pack_documents(_documents(spark, texts, ids), str(tmp_path / "p"),
                                  encoding.tokenizer_file(), capacity=64).collect()
    expected = Counter()
    for i, text in zip(ids, texts):
        all_ids = np.array(_ids(tokenizer, text), "<u4")
        first = (len(all_ids) - 1) % 64 + 1
        for piece, start in enumerate([0, *range(first, len(all_ids), 64)]):
            part = all_ids[start:first if piece == 0 else start + 64]
            expected[i, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_counts_equal_a_unigram_tokenizer(byte_pieces, spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = unigram.load_vocabulary(path) | {"bytes": byte_pieces}
    # Coarse scores make ties common.
    vocabulary["pieces"] = [[p, -float(int(-s) % 7 + 1)] for p, s in vocabulary["pieces"]]
    pieces = [("<unk>", 0.0), *map(tuple, vocabulary["pieces"])]
    if byte_pieces:
        pieces += [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    exact = Tokenizer(models.Unigram(pieces, 0, byte_pieces))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [t for t in ODD_TEXTS if t] + ["漢字とかな 漢漢漢 a漢b", "  two  spaces ", "naïve café, déjà-vu"]
    counted = {r.doc_id: r.n_tokens for r in
               unigram.count_tokens(_documents(spark, texts), vocabulary).collect()}
    assert [counted[i] for i in range(len(texts))] == [len(exact.encode(t).ids) for t in texts]


def test_rule_statistics_against_plain_counting():
    chance = random.Random(3)
    for _ in range(200):
        text = "".join(chance.choice(["a ", "b ", "c#", "\n", " ", "é ", "a b c\n"])
                       for _ in range(chance.randrange(60)))
        words = [w for w in json.loads(json.dumps(text)).replace("\n", " ").split(" ") if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3)
                  if windows[tuple(words[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if line.strip(" ")]
        assert rules.statistics(text) == (len(words), sum(map(len, words)), text.count("#"),
                                          len(lines) - len(set(lines)), len(inside))
    assert rules.statistics(None) == (0, 0, 0, 0, 0)


def test_rules_reject_odd_documents_and_keep_the_others(spark):
    chance = random.Random(5)
    word = lambda end="": "".join(chance.choices("abcdefgh", k=6)) + end
    texts = [" ".join(word("$$$" if i % 8 == 0 else "") for _ in range(80)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(0, 400)],
                                   "doc_id long, quality int")
    docs = _documents(spark, texts)
    judged = rules.fit_rules(docs, labels).judge(rules.with_statistics(docs)).collect()
    assert sum(r.kept for r in judged if r.doc_id % 8) >= 345
    assert sum(r.kept for r in judged if r.doc_id % 8 == 0) <= 5


def test_rule_thresholds_use_every_label(spark):
    chance = random.Random(6)
    word = lambda end="": "".join(chance.choices("abcdefgh", k=6)) + end
    texts = [" ".join(word("$$$" if i % 40 == 0 else "#" * (chance.random() < 0.02)) for _ in range(80))
             for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 40 > 0)) for i in range(2000)], "doc_id long, quality int")
    docs = _documents(spark, texts)
    model = rules.fit_rules(docs, labels, sample_rows=100)
    judged = model.judge(rules.with_statistics(docs)).collect()
    assert sum(r.kept for r in judged if r.doc_id % 40 == 0) <= 5
    assert sum(r.kept for r in judged if r.doc_id % 40) >= 1940


def test_rules_still_reject_after_the_quality_classifier(spark, tmp_path):
    chance = random.Random(5)
    word = lambda end="": "".join(chance.choices("abcdefgh", k=6)) + end
    docs = _documents(spark, [" ".join(word("$$$" if i % 8 == 0 else "") for _ in range(80))
                              for i in range(400)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(320)], "doc_id long, quality int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    # No labelled bad document is left, but ten odd ones without a label are.
    left = docs.where("doc_id % 8 > 0 or doc_id >= 320")
    kept = [r.doc_id for r in corpus_pipeline.keep_regular(spark, left, str(tmp_path)).collect()]
    assert sum(i % 8 == 0 for i in kept) <= 1 and len(kept) >= 340


def test_line_marginals_equal_enumeration():
    chance = np.random.default_rng(1)
    lengths = np.array([3, 1, 4])
    scores, moves = chance.normal(size=8), chance.normal(size=(2, 2))
    good, pairs = quality.Chains(lengths).marginals(scores, moves)
    at, expected_pairs = 0, np.zeros((2, 2))
    for n in lengths:
        total, each, follow = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(1 << n):
            path = [code >> i & 1 for i in range(n)]
            weight = np.exp(sum(scores[at + i] for i in range(n) if path[i])
                            + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            each += weight * np.array(path)
            for a, b in zip(path, path[1:]):
                follow[a, b] += weight
        assert np.allclose(good[at:at + n], each / total)
        expected_pairs += follow / total
        at += n
    assert np.allclose(pairs, expected_pairs)


def _held_out_accuracy(scored, labels, name, threshold):
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    right = [(r.score >= threshold) == bool(r[name]) for r in rows]
    return sum(right) / len(right)


def test_classifiers_on_held_out_rows(spark, sf001):
    from circulation.llm import jobs

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert _held_out_accuracy(jobs.quality_scores(spark, sf001), labels, "quality", 0.3) > 0.97
    assert _held_out_accuracy(jobs.toxicity_scores(spark, sf001), labels, "toxic", 0.7) > 0.88


def test_logistic_recovers_a_boundary():
    x = np.linspace(-3, 3, 200)[:, None]
    fitted = Logistic.fit(x, (x[:, 0] > 1).astype(float), penalty=0.01)
    assert fitted.predict([[2.0]])[0] > 0.9 > 0.1 > fitted.predict([[0.0]])[0]


def test_possibly_labelled_loses_no_labelled_text(spark):
    documents = spark.createDataFrame(
        [(i, f"text {i}") for i in range(500)] + [(7, None), (None, "no id")], "doc_id long, text string")
    taught = spark.createDataFrame([(i, i % 2) for i in range(0, 500, 7)] + [(7, 1), (None, 1)],
                                   "doc_id long, toxic int")
    for bits in (4, 26):
        kept = sorted(labels.possibly_labelled(documents, taught, bits).collect(), key=str)
        wanted = documents.join(taught, "doc_id", "left_semi").select("doc_id", "text").collect()
        assert set(wanted) <= set(kept) and len(kept) == len(set(kept))
    assert len(kept) < 100
    assert labels.possibly_labelled(documents, taught.limit(0)).count() == 0


def test_every_code_keeps_its_own_ratio(spark):
    chance = np.random.default_rng(4)
    codes = np.unique(chance.integers(0, 1 << 40, 300_000))
    known, unknown = codes[::2], codes[1::2]
    ratios = chance.normal(size=len(known))
    rows = spark.createDataFrame(pa.table({"code": known, "ratio": ratios}))
    table = toxicity.evidence_table(rows)
    assert np.allclose(toxicity.look_up(table, known.view(np.uint64)), ratios, rtol=1e-4)
    assert not toxicity.look_up(table, unknown.view(np.uint64)).any()


def _plain_log_ratios(texts, discount=0.75):
    """Kneser-Ney over beginnings of four letters and what follows them, counted word by word."""
    counts = {label: Counter(w for text, l in texts if l == label for w in toxicity.words(text))
              for label in (0, 1)}
    known = set(counts[0]) | set(counts[1])

    def probability(own, total, kinds, shared):
        return (max(own - discount, 0) + discount * kinds * shared) / total if total else shared

    expected = {}
    for word in known:
        start, end = word[:4], word[4:]
        same = [w for w in known if w[:4] == start]
        logs = []
        for c in (counts[1], counts[0]):
            first = probability(sum(c[w] for w in same), sum(c.values()), len({w[:4] for w in c}),
                                len(same) / len(known))
            rest = probability(c[word], sum(c[w] for w in same), sum(c[w] > 0 for w in same),
                               sum(w[4:] == end for w in known) / len(known))
            logs.append((math.log(first), math.log(rest)))
        expected[start + "*"] = logs[0][0] - logs[1][0]
        expected[word] = sum(logs[0]) - sum(logs[1])
    return expected


def test_log_ratios_equal_a_plain_count(spark):
    """Made-up texts, with repeated rows, short words and words of one class only."""
    texts = [("You fools, foolish FOOL!", 1), ("a foolproof plan for you", 0), ("", 1), (None, 0),
             ("a foolproof plan for you", 0), ("scum scummy scum", 1), ("planning plans", 0), ("\u611a\u304b", 1)]
    counts = toxicity.count_words(spark.createDataFrame(texts, "text string, label int"), most_held=3)
    got = {r.text: r.ratio for r in toxicity.log_ratios(counts).collect()}
    assert got == pytest.approx(_plain_log_ratios(texts))


def test_unknown_words_take_the_ratio_of_their_beginning():
    texts = ["insult", "insu*", "calm*"]
    table = toxicity.hash_table(toxicity.codes_of(texts), np.array([3.0, 2.0, -1.0]))
    got = toxicity.word_ratios(table, ["insulting", "insult", "calmer", "new", "insult"])
    assert np.allclose(got, [2, 3, -1, 0, 3], rtol=1e-4)


def test_toxic_documents_of_every_language_are_found(spark, data_root):
    from circulation.llm import jobs

    folder = f"{data_root}/sf0.1"
    rows = (jobs.toxicity_scores(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
            .groupBy("lang", "toxic").agg({"predicted": "avg"}).collect())
    found = {(r.lang, r.toxic): r[2] for r in rows}
    for lang in ("en", "de", "es", "fr"):
        assert found[lang, 1] > 0.6 and found[lang, 0] < 0.03
