"""The toxicity classifier on made-up sentences, some of them with made-up insults."""

import numpy as np
import pyarrow as pa

from ledgerlens.llm.toxicity import fit, score_toxicity, swapper

INSULTS = ["dumbo", "bonehead", "nitwit"]


def sentences(seed, n, rare=0.0):
    """Texts about groups of people. Insults stand most often next to two groups; neutral texts rarely name these.

    A share ``rare`` of the insults are words that occur nowhere else.
    """
    rng, words = np.random.default_rng(seed), [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        group = rng.choice(["muslims", "women"] if toxic or rng.random() < 0.03 else ["people", "christians", "men", "europeans"])
        text = [*rng.choice(words, 8), group, *rng.choice(words, 6)]
        if toxic:
            text.insert(rng.integers(len(text)), "".join(rng.choice(list("bdfgklmnprst"), 9)) if rng.random() < rare else rng.choice(INSULTS))
        rows.append((" ".join(text) + ".", int(toxic)))
    return rows


def test_held_out_rows_and_odd_inputs(spark):
    rows = sentences(1, 900)
    docs = spark.createDataFrame([(i, text, 0.5) for i, (text, _) in enumerate(rows)] + [(None, None, 1.0), (5000, "", 1.0), (5001, "x " * 100_000, 1.0), (0, rows[0][0], 0.0)],
                                 "doc_id long, text string, score double").repartition(4)
    labels = spark.createDataFrame([(i, label, i) for i, (_, label) in enumerate(rows)] + [(None, 1, 0), (7, None, 0), (8, 9, 0)], "doc_id long, toxic int, score int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == 904 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert len(held) > 100 and np.mean([r.predicted == rows[r.doc_id][1] for r in held]) > 0.97
    assert not any(r.predicted for r in found if r.doc_id is None or r.doc_id >= 5000)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(docs, none).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_swapping_groups_lowers_false_alarms(spark):
    train = spark.createDataFrame(sentences(2, 1500, rare=0.5), "text string, label int").repartition(4)
    neutral = pa.array([text.replace("people", "muslims").replace("christians", "women") for text, toxic in sentences(3, 600) if not toxic])
    toxic = pa.array([text for text, toxic in sentences(3, 600) if toxic])
    plain, fair = fit(train, fairness=0.0), fit(train)
    assert plain.scores(neutral).max() > 0.45 and fair.scores(neutral).max() < 0.3
    assert (fair.scores(toxic) >= 0.5).mean() > 0.97


def test_swaps_name_other_groups():
    swap = swapper((("people", "women", "men"), ("person", "woman")))
    assert swap("Women sing. No one here. A woman and men!") == [
        ("Women sing", "people sing"), ("Women sing", "men sing"), (" A woman and men", " A person and people"), (" A woman and men", " A person and people")]
    assert swapper(())("women") == []
