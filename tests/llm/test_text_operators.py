"""Text operators on small tables, against brute force; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from starloom.llm import decontaminate, near_dedup, packing, quality, substring_dedup
from starloom.llm.common import Encoder, stored
from starloom.llm.length_histogram import encoded_lengths, length_histogram
from starloom.llm.line_crf import fit
from starloom.llm.token_files import TokenFile, read_token_files, write_token_files

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: The extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, n_words int, content string, row string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


BASE = words(200, 1)
TEXTS = [
    (1, " ".join(BASE)), (2, " ".join([*BASE[:100], "changed", *BASE[101:]])), (3, " ".join(BASE).upper()),
    (4, " ".join(words(80, 2) + BASE[20:90] + words(80, 3))), (5, " ".join(words(150, 4))), (6, None), (7, ""),
    (8, "one two"), (9, "one two"), (10, " \n\t "), (5, " ".join(words(150, 4))), (None, " ".join(BASE)),
    (11, "İé  漢字 \x1c odd\n\nspaces  " + "x" * 50_000), (12, " ".join(words(5000, 5))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "a", "b") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("path,byte_level", [(WORD_FILE, False), (BYTE_FILE, True)])
def test_encoding_by_words_equals_whole_texts(path, byte_level):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab 'sd\n\t ́éÉİßΣ漢😀12.,!\x1c\x85\xa0", k=rng.randint(0, 40))) for _ in range(3000)]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(Encoder(path, byte_level).encode(texts)) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_token_files_round_trip(docs, nothing):
    manifest = write_token_files(docs, WORD_FILE, 2, space_starts_word=False)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(WORD_FILE)
    expected = sorted(TEXTS, key=lambda d: (d[0] is not None, d[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    start = 0
    for row, (_, text) in zip(rows, expected):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert read_token_files(write_token_files(nothing, WORD_FILE, 2, space_starts_word=False)).count() == 0
    found = []
    for file in manifest.collect():
        system, path = fs.FileSystem.from_uri(file.folder)
        with system.open_input_file(f"{path}/{file.file}") as source:
            found += TokenFile(source).find(5)
    assert len(found) == 2 and found[0] == found[1]


def test_length_histogram_answers_every_limit(docs, nothing):
    sizes = [r[0] for r in encoded_lengths(docs, BYTE_FILE, space_starts_word=True).collect()]
    rows = length_histogram(encoded_lengths(docs, BYTE_FILE, space_starts_word=True)).collect()
    assert sum(r.docs for r in rows) == len(sizes) == len(TEXTS)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes)
        assert r.longer_docs == sum(n > r.n_tokens for n in sizes)
    assert length_histogram(encoded_lengths(nothing, BYTE_FILE, space_starts_word=True)).count() == 0


def test_passages_are_found_exactly(spark, docs, nothing, monkeypatch):
    items = spark.createDataFrame(
        [(1, " ".join(BASE[30:45])), (2, "One, TWO!"), (3, None), (None, "one two"), (2, "One, TWO!"), (4, "x y z")],
        "item_id long, text string")
    for block in (1 << 20, 40):  # all items at once, then in several blocks
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = decontaminate.find_passages(docs, items).select("row.doc_id", "spans", "items").collect()
        hit = {r.doc_id: (sum(s.last - s.first for s in r.spans), r["items"]) for r in rows}
        assert len(rows) == len(TEXTS)
        assert {i: h for i, h in hit.items() if h[0]} == {
            1: (15, ["1"]), 2: (15, ["1"]), 3: (15, ["1"]), None: (15, ["1"]), 4: (15, ["1"]), 8: (2, ["2"]), 9: (2, ["2"])}
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [5, 5, 6, 7, 8, 9, 10, 11, 12]
    assert decontaminate.find_passages(nothing, items).count() == 0
    assert decontaminate.find_passages(docs, items.limit(0)).where("size(items) > 0").count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    rng = random.Random(5)
    texts = [(i, t) for i, t in TEXTS]
    for group in range(3):  # edited copies that are each close to one text only
        base = words(300, 50 + group)
        for copy in range(25):
            own = list(base)
            for at in rng.sample(range(300), 4 if copy else 0):
                own[at] = f"edit{group}{copy}"
            texts.append((100 + 100 * group + copy, " ".join(own)))
    sets = {}
    for i, text in texts:
        low = (text or "").lower().split() if (text or "").isascii() else (text or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(low[k:k + 5]) for k in range(max(len(low) - 4, min(len(low), 1)))}
    part = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                part[a] = part[b] = min(part[a], part[b])
        if all(part[part[i]] == part[i] for i in part):
            break
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    rows = near_dedup.near_duplicates(frame, 85).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == part
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id is not None} == {i: len(s) for i, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(docs, 85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 4, 5, 6, 7, 8, 10, 11, 12}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_family_of_similar_texts(spark, monkeypatch):
    rng = random.Random(11)
    base, texts = words(300, 70), []
    for i in range(600):  # a filled-in form: all texts share most wording, few pairs reach the threshold
        own = list(base)
        for at in rng.sample(range(300), 4):
            own[at] = f"field{i}x{at}"
        texts.append(own)
    for i in range(0, 600, 20):  # one of twenty has a partner with four more words changed
        texts[i + 7] = [f"new{i}" if at % 80 == 40 else word for at, word in enumerate(texts[i])]
    sets = [{tuple(t[k:k + 5]) for k in range(296)} for t in texts]
    part = list(range(600))
    for a, b in combinations(range(600), 2):
        both = len(sets[a] & sets[b])
        if part[a] != part[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    assert 400 < len(set(part)) < 580
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for rows in (2048, 100):  # regions in one piece, then in several blocks
        monkeypatch.setattr(near_dedup, "BLOCK_ROWS", rows)
        found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, 85).collect()}
        assert found == dict(enumerate(part))


def test_repeats_match_window_search(docs, nothing):
    known: dict[tuple, int] = {}
    expected = []
    for i, text in sorted(((i, t) for i, t in TEXTS if i is not None), key=lambda d: d[0]):
        own = (text or "").encode().split()
        gone = set()
        for s in range(len(own) - 49):
            if known.setdefault(tuple(own[s:s + 50]), i) < i:
                gone.update(range(s, s + 50))
        expected.append((i, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    rows = [tuple(r) for r in substring_dedup.find_repeats(docs).where("doc_id IS NOT NULL").collect()]
    assert sorted(rows) == sorted(expected)
    assert any(removed for _, _, removed, _ in expected)
    cut = {r.doc_id: r.text for r in substring_dedup.drop_repeats(docs).collect()}
    assert 6 not in cut and cut[1] == TEXTS[0][1] and len(cut[4].split()) == 160
    assert substring_dedup.find_repeats(nothing).count() == 0


def test_line_field_tells_held_out_lines_apart(spark, nothing):
    rng = random.Random(9)
    good = lambda: "\n".join(" ".join(words(12, rng.random())) + "." for _ in range(4))
    bad = lambda: "\n".join(" | ".join(words(12, rng.random())).upper() for _ in range(4))
    texts = [(i, good() if i % 2 else bad()) for i in range(120)] + [(200, None), (201, "short")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (70, None), (71, 7)],
                                   "doc_id long, quality int")
    field = quality.fit_lines(docs, labels)
    kept = {r.doc_id: r.kept for r in quality.judge(docs, field).collect()}
    assert kept == {i: i < 200 and i % 2 == 1 for i, _ in texts}
    assert {r.doc_id for r in quality.drop_low_quality(docs, field).collect()} == {i for i, k in kept.items() if k}
    assert quality.judge(nothing, field).count() == 0
    unlabelled = quality.fit_lines(docs, labels.limit(0))
    assert all(r.kept != r.base_failed for r in quality.judge(docs, unlabelled).collect())


def test_a_very_long_labelled_text_is_fitted_in_pieces():
    rng = np.random.default_rng(5)
    texts = [rng.normal(size=(n, 3)) + 4 * k for n in (3, 40, 60_000) for k in (0, 1)]
    field = fit(texts, [0, 1] * 3, rounds=20)
    assert [round(field.decode(text).mean()) for text in texts] == [0, 1] * 3


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(3)
    field = fit([rng.normal(size=(5, 3)) + k for k in (0, 1) for _ in range(10)], [0] * 10 + [1] * 10)
    for _ in range(20):
        x = rng.normal(size=(6, 3))
        scores = x @ field.weights
        every = [[k >> t & 1 for t in range(6)] for k in range(64)]
        value = lambda y: sum(scores[t, y[t]] for t in range(6)) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
        assert value(field.decode(x).tolist()) == pytest.approx(max(map(value, every)))


def test_packing_places_every_piece_once(docs, nothing):
    packed = packing.pack_documents(docs, BYTE_FILE, 0, 512).collect()
    sizes = Counter()
    for r in packed:
        sizes[r.sequence_id] += r.length
    assert max(sizes.values()) <= 512 and len(sizes) <= -(-sum(sizes.values()) // 512) + 1
    for sequence in sizes:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
    pieces = stored(packing.cut_pieces(docs, BYTE_FILE, 0, 512), "test_pieces")
    joined = packing.join_sequences(packing.pack(pieces, 512)).collect()
    assert sorted(len(r.ids) // 4 for r in joined) == sorted(sizes.values())
    assert packing.pack_documents(nothing, BYTE_FILE, 0).count() == 0


def test_plan_uses_exact_complements():
    for counts in ({10: 3}, {6: 5, 4: 5}, {5: 2, 3: 2, 2: 2}, {7: 1, 1: 3}, {9: 4, 8: 4, 2: 4, 1: 4}):
        plan = packing.plan_sequences(counts, 10)
        assert sum((Counter({n: k * times for n, k in p.items()}) for p, times in plan), Counter()) == Counter(counts)
        assert sum(times for _, times in plan) == -(-sum(n * k for n, k in counts.items()) // 10)
