"""Chat formatting as a round trip; vector groups against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from muster.llm import chat, recurrent, vectors

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    # Chat turns made up for the test.
    events = [(1, 0, 0, "message", "user", "hi <|end|> \\ [INST]"), (1, 0, 1, "edit", "user", "hello </s>\\"),
              (1, 1, 0, "message", "assistant", "wro"), (1, 1, 1, "delta", "assistant", "ng"),
              (1, 1, 2, "regenerate", "assistant", ""), (1, 1, 3, "delta", "assistant", "ri"),
              (1, 1, 4, "delta", "assistant", "ght"), (1, None, 0, "message", None, None),
              (2, 0, 0, "message", "user", "twice"), (2, 0, 0, "message", "user", "twice")]
    done = chat.formatted_chats(spark.createDataFrame(events, EVENTS))
    rows = {r["conv_id"]: r for r in done.withColumn("turns", chat.parsed_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("", ""), ("user", "hello </s>\\"), ("assistant", "right")]
    assert [tuple(t) for t in rows[2]["turns"]] == [("user", "twice")] * 2
    assert [s["text"] for s in rows[1]["segments"] if s["loss"]] == ["right"]
    assert "</s>" not in rows[1]["formatted"]


@pytest.mark.parametrize("shard_size", [8192, 60])
def test_vector_groups_equal_brute_force(spark, shard_size):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.15])).tolist() for i in range(150)]
    rows = [(i, p, i % 2) for i, p in enumerate(points)] + [(200 + i, points[0], 0) for i in range(5)]
    rows += [(300, None, 0), (301, [], 0), (302, [0.0] * 16, 0), (303, [None] + points[0][1:], 0), (304, points[0], None),
             (305, [float("nan")] * 16, 0), (306, points[0][:5], 0), (307, [float("inf")] + points[0][1:], 0)]
    found = vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), shard_size=shard_size)
    got = {r["vec_id"]: r for r in found.collect()}
    units = {i: np.float32(p).astype(float) / np.linalg.norm(np.float32(p).astype(float)) for i, p, _ in rows if i < 300}
    label = {i: lab for i, _, lab in rows}
    near = {i: [j for j in units if label[i] == label[j] and units[i] @ units[j] >= 0.93] for i in units}
    low = {i: i for i in units}
    for _ in units:
        low = {i: min(low[j] for j in near[i]) for i in units}
    assert {i: got[i]["component_id"] for i in units} == low
    assert {i: got[i]["n_links"] for i in units} == {i: len(near[i]) - 1 for i in units}
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(300, 308))


def test_lone_links_are_found_where_the_graph_misses_them():
    class Cut(vectors.Graph):
        """A graph whose walks reach nothing."""
        def within(self, query, cosine, beam):
            return np.zeros(0, np.int64)

    points = np.random.default_rng(3).normal(size=(400, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = points[200:].copy()
    queries[1] = points[5]
    expected = queries @ points[:200].T >= 0.93
    assert expected[1, 5] and (vectors.links_found(queries, Cut(points[:200]), 0.93) == expected).all()


def test_network_gradients():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(float) * 3 for k, v in recurrent.new_weights().items()}
    window, state = rng.integers(0, recurrent.FREQUENT, (5, 7)), rng.normal(size=(7, recurrent.HIDDEN))
    window[2, 3] = recurrent.END
    grads, _, _ = recurrent.gradients(weights, state, window)
    for name, at in (("input", (window[0, 0], 3)), ("state", (2, 40)), ("classes", (1, 2)),
                     ("words", (window[1, 1] // recurrent.PER_CLASS, 3, 4))):
        losses = []
        for change in (1e-5, -1e-5):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += change
            losses.append(recurrent.gradients(moved, state, window)[2])
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-3, abs=1e-9)
