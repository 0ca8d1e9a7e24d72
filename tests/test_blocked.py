import numpy as np
import pandas as pd

from placerank.operators import blocked
from placerank.operators.blocked import top_items


def test_blocked_top_items_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    users, items = [], []
    for key in ("s1", "s2"):
        for u in range(1, 40):
            users.append((key, (100 if key == "s2" else 0) + u, rng.normal(size=3).astype(float).tolist(), 1 + u % 4))
        for i in range(1, 60):
            # Repeated vectors make exact score ties.
            vec = rng.normal(size=3) if i % 7 else np.array([0.5, 0.5, 0.5])
            items.append((key, (1000 if key == "s2" else 0) + i, vec.astype(float).tolist()))
    udf = spark.createDataFrame(users, "set_key string, user long, features array<float>, k int")
    idf = spark.createDataFrame(items, "set_key string, item long, features array<float>")
    for user_k in (None, "k"):
        got = {(r["user"], r["rank"]): r["item"]
               for r in top_items(udf, idf, 3, user_k=user_k, user_block=7, item_block=11).collect()}
        want = {}
        for key, u, f in [(x[0], x[1], x[2]) for x in users]:
            limit = 3 if user_k is None else [x[3] for x in users if x[1] == u][0]
            f32 = np.array(f, dtype=np.float32)
            scored = [(-(f32 @ np.array(v, dtype=np.float32)), i) for k2, i, v in items if k2 == key]
            for rank, (_, i) in enumerate(sorted(scored)[:limit], start=1):
                want[(u, rank)] = i
        assert got == want


def test_a_block_is_scored_a_few_users_at_a_time(monkeypatch):
    monkeypatch.setattr(blocked, "SCORES", 20)
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(9, 3)), rng.normal(size=(10, 3))
    found = blocked._score_block(pd.DataFrame({"_u": range(9), "_k": 3, "_f": list(users)}), pd.DataFrame({"_i": range(10), "_f": list(items)}))
    assert found["item"].to_numpy().reshape(9, 3).tolist() == np.argsort(-(users @ items.T), axis=1)[:, :3].tolist()


def test_block_scoring_runs_where_workers_cannot_import_the_package(tmp_path):
    # The driver adds the package to its own path only; Python workers start elsewhere.
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from placerank.session import build_session
from placerank.operators.blocked import top_items
spark = build_session(master="local[2]")
users = spark.createDataFrame([("s", 1, [1.0, 0.0])], "set_key string, user long, features array<float>")
items = spark.createDataFrame([("s", 7, [2.0, 0.0]), ("s", 8, [1.0, 0.0])], "set_key string, item long, features array<float>")
print("ITEMS", [r["item"] for r in top_items(users, items, 1).collect()])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True,
                         text=True, timeout=300)
    assert "ITEMS [7]" in out.stdout, out.stderr[-2000:]
