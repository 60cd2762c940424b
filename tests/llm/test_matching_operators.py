"""Near-duplicates, decontamination, archives and chat on small made-up rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from circulation.llm import chat, components, decontaminate, filters, simhash, warc

DOCS = "doc_id long, text string, fingerprint string, key int"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], DOCS)


def _groups(nodes, links):
    """Smallest member reachable from each node, by plain search."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    texts = [None, "", " ", "One", "ONE two", "É one TWO three", "a b c " * 300,
             " ".join(map(str, range(900)))]
    for text in texts:
        assert simhash.majority_bits(simhash.shingle_hashes(text, 3)) == _plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_join_all_fingerprints_within_the_radius(spark, tmp_path, radius):
    chance = random.Random(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = chance.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in chance.sample(range(64), chance.randrange(1, 5)):
                value ^= 1 << bit
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius)
    roots = {r.node: r.root for r in
             components.connected_components(links, str(tmp_path / "links")).collect()}
    near = [(a, b) for a, b in itertools.combinations(signed, 2)
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
    assert {n: roots.get(n, n) for n in signed} == _groups(signed, near)


def test_components_of_long_chains_and_stars(spark, tmp_path):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    random.Random(1).shuffle(links)
    found = components.connected_components(
        spark.createDataFrame(links, "a long, b long"), str(tmp_path / "links")).collect()
    assert len(found) == 61 + 60
    assert {r.node: r.root for r in found} == _groups({n for link in links for n in link}, links)


def test_one_document_of_each_group_stays(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(400))
    docs = _documents(spark, [(4, long), (2, long + " more"), (9, "other text here"), (9, "other text here"),
                              (5, None), (6, ""), (None, "no id")])
    kept = filters.distinct_documents(docs, str(tmp_path / "near"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 5, 9]
    none = filters.distinct_documents(docs.where("false"), str(tmp_path / "none"))
    assert none.count() == 0


def test_missing_and_repeated_ids_do_not_mix_documents(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(300))
    docs = _documents(spark, [(None, text("a")), (None, text("a")), (None, text("b")), (3, text("b")),
                              (7, text("c")), (7, text("d")), (7, text("d")), (None, text("e"))])
    kept = filters.distinct_documents(docs, str(tmp_path / "near")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [
        (0, "a"), (0, "e"), (3, "b"), (7, "c"), (7, "d")]
    benchmark = spark.createDataFrame([(0, text("a")), (1, text("c"))], "item_id long, text string")
    clean = filters.uncontaminated_documents(docs, benchmark, str(tmp_path / "leaks"))
    assert clean.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[0]) for r in clean.collect()) == [
        (0, "b"), (0, "e"), (3, "b"), (7, "d"), (7, "d")]


def test_seeds_hit_every_passage_with_a_fifth_replaced():
    for words, replaced in ((13, 2), (15, 3)):
        for gone in itertools.combinations(range(words), replaced):
            assert any(not set(gone) & {at + s for s in seed} for seed in decontaminate.SEEDS
                       for at in range(words - seed[-1]))


def test_overlaps_tolerate_replaced_words(spark, tmp_path):
    chance = random.Random(2)
    words = lambda n: ["".join(chance.choices("abcdefghijk", k=7)) for _ in range(n)]
    item, short = words(30), words(6)
    changed = [w if i % 6 else "changed" for i, w in enumerate(item)]
    half = [w if i % 2 else "changed" for i, w in enumerate(item)]
    docs = _documents(spark, [
        (1, " ".join(words(50) + item + words(50))), (2, " ".join(words(9) + changed + words(9))),
        (3, " ".join(words(9) + half + words(9))), (4, " ".join(words(200))),
        (5, " ".join(words(3) + item[:12] + words(3))), (6, " ".join(words(3) + item[5:18] + words(3))),
        (7, ", ".join(short).upper()), (8, None), (None, " ".join(item))])
    benchmark = spark.createDataFrame(
        [(0, " ".join(item)), (0, " ".join(item)), (1, " ".join(short)), (2, None), (3, "two words"),
         (None, " ".join(item))], "item_id long, text string")
    rows = decontaminate.find_overlaps(docs, benchmark, str(tmp_path / "o")).collect()
    assert {(r.doc_id, r.item_id, r.doc_start, r.n_words) for r in rows} == {
        (1, 0, 50, 30), (2, 0, 10, 29), (6, 0, 3, 13), (7, 1, 0, 6), (None, 0, 0, 30)}
    kept = filters.uncontaminated_documents(docs, benchmark, str(tmp_path / "k"))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 8]
    assert decontaminate.find_overlaps(docs.where("false"), benchmark.where("false"),
                                       str(tmp_path / "e")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + "é" * 60 + "</html>"
    rows = [(3, "http://a/\r\nx", page), (1, "http://b/", page), (2, None, "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", "z" * 200_000), (7, "u", page), (None, "u", page)]
    pages = spark.createDataFrame([(*r, 0) for r in rows],
                                  "page_id long, url string, html string, kind int")
    folders = [str(tmp_path / name) for name in ("a", "b")]
    manifests = [warc.write_archives(pages, f, pages_per_shard=3, file_bytes=400) for f in folders]
    assert manifests[0] == manifests[1] and len(manifests[0]["files"]) > 3
    for file in manifests[0]["files"]:
        first, second = ((tmp_path / name / file["name"]).read_bytes() for name in ("a", "b"))
        assert first == second
    found = {r.page_id: r for r in warc.read_archives(spark, folders[0]).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), hashlib.sha256(payload).hexdigest())
        first = 1 if html == page and page_id in (3, 7) else None
        assert row.refers_to == first
        assert row.record_type == ("revisit" if first else "response")
        assert first or bytes(row.payload) == payload
    warc.write_archives(pages.where("false"), str(tmp_path / "c"))
    assert warc.read_archives(spark, str(tmp_path / "c")).count() == 0


# Made-up turns with control strings, to test that they can be read back.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>assistant\nno", "<\\|end|> <\\\\|x", "[\\INST] <s>",
          "", "plain"]


def test_control_strings_are_escaped_reversibly():
    for text in [*TRICKY, *map("".join, itertools.product("<[\\|/s>", repeat=5))]:
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(s in escaped for s in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_conversations_read_back(spark):
    turns = [(c, t, ["user", "assistant", "a\nrole", None][(c + t) % 4], TRICKY[(c * t) % 6])
             for c in range(5) for t in range(7)] + [(None, None, "assistant", None), (9, 0, "user", "é")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(frame.withColumn("content", chat.text_content(F.col("text"))))
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conv_id in {t[0] for t in turns}:
        mine = [(r or "", x or "") for c, _, r, x in turns if c == conv_id]
        loss = "".join(x for r, x in mine if r == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(mine), len(loss))
        assert row.turns_sha256 == hashlib.sha256(
            "".join(f"{r}\n{x}\n" for r, x in mine).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, **fields: {"type": kind, **fields}
    content = [part("text", text="see"), part("image", uri="a.png", width=57, height=28), part("text", text="<|image|>"),
               part("audio", uri="b.wav", seconds=1.1), part("document", uri="c.pdf", pages=2), part("hologram", uri="d")]
    row = chat.format_turns(spark.createDataFrame(
        [(1, 0, "user", content)], f"conv_id long, turn long, role string, content array<{chat.PART}>")).first()
    assert row.formatted == ("<|turn|>user\nsee<|image|><\\|image|><|audio|><|document|>"
                             "<|attachment|><|end|>\n")
    assert [(a.type, a.uri, a.n_tokens) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 28), ("document", "c.pdf", 1024), ("hologram", "d", 1)]
    assert row.expanded_tokens == 1056
