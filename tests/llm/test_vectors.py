"""Hard negatives, clusters and languages against plain computations on small tables made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from samplestream.llm import centroids, hard_negatives, languages, vectors

COLUMNS = "vec_id long, embedding array<float>, label int, place string"


def whole(embedding, width=6):
    out = [int(np.floor(256 * float(np.float32(x)))) for x in embedding]
    return out + [0] * (width - len(out))


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with ties, copies, a shorter one, nulls and numbers that are none; made up for the test."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    made = [(i, (centres[i % 4] + rng.normal(size=6) / 4).tolist(), [0, 1, 2][i % 3], "clash") for i in range(300)]
    made += [(300 + i, made[20][1], i % 2, None) for i in range(40)]
    return made + [(400, [0.5, 0.25], 1, ""), (401, None, 1, ""), (402, [None] * 6, 1, ""), (403, [float("nan")] * 6, 1, ""),
                   (410, [float("inf")] * 6, 0, ""), (420, made[0][1], None, "")]


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        places = hard_negatives.curve_places(cells, bits)
        path = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert len(set(places)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_row_of_a_block():
    rng = np.random.default_rng(4)
    anchors, block = rng.normal(size=(20, 5)), rng.normal(size=(30, 5)) + 2
    least, most = hard_negatives.score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (scores >= least - 1e-9).all() and (scores <= most + 1e-9).all()


@pytest.mark.parametrize("at_once", [8192, 7])
def test_hard_negatives_match_all_scores(spark, rows, at_once):
    table = vectors.whole_vectors(spark.createDataFrame(rows, COLUMNS))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    usable = {r[0]: (r[2], np.array(whole(r[1]))) for r in rows if r[2] is not None and r[0] not in (401, 402, 403, 410)}
    expected = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ vector), i) for i, (_, v) in usable.items() if i != anchor)
        for score, positive in [x for x in ranked if usable[x[1]][0] == label][:5]:
            hard = [x for x in ranked if usable[x[1]][0] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(hard, 1)]
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_blocks_outside_a_window_are_not_read(spark):
    corners = [[1.0, 0, 0, 0], [0, 1.0, 0, 0], [0, 0, 1.0, 0], [0, 0, 0, 1.0]]
    made = [(i, [x + (i % 7) / 100 for x in corners[i % 4]], 0, None) for i in range(400)]
    blocks = hard_negatives.curve_blocks(vectors.whole_vectors(spark.createDataFrame(made, COLUMNS)), 4, block_rows=20).collect()
    assert sorted(i for b in blocks for i in b.vec_ids) == list(range(400))
    anchor = np.array([whole(corners[0], 4)], dtype=float)
    _, most = hard_negatives.score_bounds(anchor, np.array([b.lows for b in blocks]), np.array([b.highs for b in blocks]))
    needed = [any(i % 4 == 0 for i in b.vec_ids) for b in blocks]  # only this corner's rows score high
    assert (most[0] >= 0.8 * 256 ** 2).tolist() == needed and sum(needed) < len(blocks) / 2


def test_no_vectors(spark, rows):
    none = vectors.whole_vectors(spark.createDataFrame(rows, COLUMNS).limit(0))
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert centroids.clustered(none).count() == 0


def test_repeated_ids_keep_one_row(spark, rows):
    table = vectors.whole_vectors(spark.createDataFrame(rows + rows[:50], COLUMNS))
    once = vectors.whole_vectors(spark.createDataFrame(rows, COLUMNS))
    mined = [sorted(map(tuple, hard_negatives.hard_negatives(t, F.col("vec_id") % 50 == 0).collect())) for t in (table, once)]
    assert mined[0] == mined[1]


@pytest.mark.parametrize("shard_width", [6, 4, 1])
def test_clusters_match_plain_rounds(spark, rows, shard_width):
    full = [r for r in rows if r[0] not in (400, 401, 402, 403, 410)]
    table = vectors.whole_vectors(spark.createDataFrame(full, COLUMNS))
    found = {r.vec_id: r for r in centroids.clustered(table, 12, 3, shard_width=shard_width).collect()}
    points = np.array([whole(r[1]) for r in full])
    start = sorted(range(len(full)), key=lambda i: hashlib.sha256(f"2:{full[i][0]}".encode()).hexdigest())[:12]
    places = points[start]
    for step in range(4):
        distances = ((points[:, None] - places) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < 3:
            places = np.array([points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else places[c] for c in range(12)])
    assert len(found) == len(full)
    for i, row in enumerate(full):
        its = found[row[0]]
        assert (its.cluster, its.distance) == (nearest[i], distances[i].min())
        assert its.cluster_inertia == distances.min(axis=1)[nearest == nearest[i]].sum() and its.inertia == distances.min(axis=1).sum()
        assert its.centroid_sha256 == hashlib.sha256(",".join(map(str, places[nearest[i]])).encode()).hexdigest()


WORDS = {"en": "the river flows under an old stone bridge with cold water", "de": "der alte fluss fließt unter einer kühlen brücke durch die stadt",
         "es": "el río corre bajo un puente viejo con agua muy fría"}


def sentence(rng, lang, words):
    return " ".join(rng.choice(WORDS[lang].split(), words))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = np.random.default_rng(6)
    made = [(i, sentence(rng, lang, int(rng.integers(5, 60))), lang, "clash") for i, lang in enumerate(np.repeat(list(WORDS), 60).tolist())]
    odd = [(900, None, "en", ""), (901, "", "en", ""), (902, "12 + 3 = 15!", "en", ""), (903, sentence(rng, "de", 40_000), None, ""),
           (904, sentence(rng, "en", 120) + " " + sentence(rng, "de", 60), "en", ""), (904, "Ω", "en", "")]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string, learnt string")
    found = languages.predicted(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(found) == len(made) + len(odd) and all(0 <= r.score <= 1 for r in found)
    its = {r.doc_id: r for r in found if r.doc_id != 904}
    assert all(its[i].lang_pred == lang and its[i].languages == [lang] for i, _, lang, _ in made)
    assert [its[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    mixed = max((r for r in found if r.doc_id == 904), key=lambda r: len(r.languages))
    assert mixed.languages == ["en", "de"] and abs(mixed.shares[0] - 0.6) < 0.15


def test_languages_without_teachers(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages.predicted(docs, F.lit(True)).collect()] == ["und"]
    assert languages.predicted(docs.limit(0), F.lit(True)).count() == 0
