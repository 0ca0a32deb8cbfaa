"""Hard negatives, languages and periodic runs against plain searches; all data is made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np

from starloom.llm import jobs
from starloom.llm.hard_negatives import best_rows, hard_negatives, hilbert_keys, needed_blocks
from starloom.llm.language import UNKNOWN, fit_languages, predict_languages
from starloom.llm.periodic_runs import find_runs, runs_of

VECTORS = "id long, label int, vector array<float>, score int, window string"


def plain_negatives(rows, positives=5, negatives=10):
    """Every anchor against every row, one by one."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scores = [(-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor]
        for s, positive, _ in sorted(r for r in scores if r[2] == label)[:positives]:
            fits = sorted(r for r in scores if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s)[:negatives]
            found += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_equal_a_search_over_all_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), rng.normal(size=6).round(1).tolist()) for i in range(400)]
    rows += [(i, 1, [0.5] * 6) for i in range(400, 440)]  # equal vectors: ties go to the smaller id
    odd = [(None, 1, [1.0] * 6), (500, None, [1.0] * 6), (510, 1, None), (520, 1, [1.0, None] * 3),
           (530, 2, [float("nan")] * 6), (540, 2, [float("inf")] * 6), rows[7], rows[10]]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows + odd], VECTORS).repartition(3)
    whole = [(i, label, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, label, v in rows]
    found = hard_negatives(frame, "id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == plain_negatives(whole)
    assert hard_negatives(frame.limit(0), "id % 10 = 0").count() == 0
    assert hard_negatives(frame, "id < 0").count() == 0


def test_bounds_keep_every_wanted_row():
    rng = np.random.default_rng(6)
    skipped = 0
    for same in (True, False):
        centres = rng.integers(-300, 300, (12, 5))
        blocks = [(np.arange(40) + 40 * k, np.full(40, k // 3), centre + rng.integers(-20, 20, (40, 5)))
                  for k, centre in enumerate(centres)]
        anchors = (np.arange(-9, 0), rng.integers(0, 4, 9), rng.integers(-300, 300, (9, 5)))
        windows = np.array([[a, w, -10**6 + w * 40_000, 10**6 if w else 1 << 62] for a in range(9) for w in range(3)])
        zones = [{"block": k, "size": 40, "label_low": labels[0], "label_high": labels[0],
                  "low": v.min(0).tobytes(), "high": v.max(0).tobytes()} for k, (_, labels, v) in enumerate(blocks)]
        for window in windows:
            needed = needed_blocks(anchors, window[None], zones, same, 5)
            some, every = (best_rows(anchors, window[None], iter(read), same, 5)
                           for read in ([blocks[k] for k in needed], blocks))
            assert all((a == b).all() for a, b in zip(some, every))
            skipped += len(blocks) - len(needed)
    assert skipped > 100


def test_curve_moves_one_step_at_a_time():
    for bits, axes in ((3, 2), (2, 3)):
        cells = np.array(list(product(range(1 << bits), repeat=axes)))
        order = sorted(zip(map(bytes, hilbert_keys(cells, bits)), cells.tolist()))
        assert all(np.abs(np.subtract(a, b)).sum() == 1 for (_, a), (_, b) in zip(order, order[1:]))


def made_up_text(rng: random.Random, syllables: str) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))) + ". 12!"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    tongues = {"xa": "ka to mi ren sol", "xb": "ka ti me run sal", "xc": "ж ша ло ми"}
    rows = [(i, made_up_text(rng, tongues[lang]), lang, 0.5) for i in range(600) for lang in [rng.choice(list(tongues))]]
    odd = [(900, None, "xa", 0.1), (901, "", None, 0.1), (902, "12 34 !", "xa", 0.1), (None, "kamiren", "xa", 0.1),
           (903, "漢字", None, 0.1), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double").repartition(3)
    model = fit_languages(docs.where("doc_id < 300"), per_language=60)
    found = predict_languages(docs.where("doc_id >= 300 OR doc_id IS NULL"), model).collect()
    assert len(found) == 300 + 5
    assert sum(r.lang_pred == r.row.lang for r in found if (r.row.doc_id or 900) < 900) >= 0.97 * 300
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.row.doc_id for r in found if r.lang_pred == UNKNOWN} == {900, 901, 902}
    assert predict_languages(docs.limit(0), model).count() == 0
    unlearned = fit_languages(docs.where("lang IS NULL"))
    assert {r.lang_pred for r in predict_languages(docs, unlearned).collect()} == {UNKNOWN}


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """For every period the longest stretches that keep it, less those with a smaller period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            if end > at and len(stretch) >= max(24, 3 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_words(rng: random.Random) -> list[bytes]:
    words = []
    while len(words) < 300:
        turn = [bytes([97 + rng.randrange(3)]) for _ in range(rng.randint(1, 50))]
        words += (turn * 6)[:rng.randint(1, 5 * len(turn))]
        words += [b"%d" % rng.randrange(99) for _ in range(rng.randint(0, 9))]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    texts = [periodic_words(rng) for _ in range(60)] + [[], [b"a"] * 23, [b"a"] * 24, [b"a", b"b"] * 2000]
    found = runs_of(texts)
    assert found == [plain_runs(words) for words in texts[:-1]] + [[(0, 4000, 2)]]
    assert sum(map(len, found)) > 100


def test_run_digests(spark):
    rng = random.Random(5)
    texts = [(i, b" \n".join(periodic_words(rng)).decode()) for i in range(20)]
    texts += [(30, None), (31, ""), (32, "one two"), (None, "a " * 30), texts[0]]
    docs = spark.createDataFrame([(i, t, 3) for i, t in texts], "doc_id long, text string, n_words int").repartition(3)
    expected = []
    for i, text in texts:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        sha = [hashlib.sha256(text).hexdigest() for text in (
            "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode(),
            b" ".join(word for at, word in enumerate(words) if at not in gone))]
        expected.append((i, len(runs), *most, 1000 * most[1] // most[2] if runs else None, *sha))
    key = lambda row: (row[0] is None, row[0])
    assert sorted(map(tuple, jobs.periodic_runs(docs).collect()), key=key) == sorted(expected, key=key)
    assert find_runs(docs.limit(0)).count() == 0


def test_languages_of_a_folder(spark, sf001):
    found = jobs.document_languages(spark, sf001).toPandas()
    docs = jobs.table(spark, sf001, "documents").select("doc_id", "lang").toPandas()
    held_out = found.merge(docs, on="doc_id").query("held_out")
    assert len(found) == len(docs) and (held_out.lang == held_out.lang_pred).mean() >= 0.97
