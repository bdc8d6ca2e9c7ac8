import hashlib
import math

import numpy as np
import pytest

from starloom.llm.vector_codes import compress_vectors, nearest, vector_codes_query, walsh


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry; rows are (key, vector)."""
    kept = sorted((k, [math.floor(1024 * x) for x in v]) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = np.array([v for _, v in kept], dtype=object).reshape(len(kept), parts, width)
    books = [[list(v) for v in cut[:entries, p]] for p in range(parts)]

    def assign(p):
        book = np.array(books[p], dtype=np.int64)
        distance = ((cut[:, p].astype(np.int64)[:, None] - book) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            code = assign(p)[0]
            for e in set(code.tolist()):
                books[p][e] = [int(sum(column)) // int((code == e).sum()) for column in cut[code == e, p].T]
    found = [assign(p) for p in range(parts)]
    codes = {k: (bytes(int(f[0][i]) for f in found).hex(), int(sum(f[1][i] for f in found))) for i, (k, _) in enumerate(kept)}
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_transform_keeps_squared_distances():
    rng = np.random.default_rng(5)
    for width in (1, 3, 8, 20):
        a, b = rng.integers(-900, 900, (2, 50, width))
        size = walsh(a).shape[1]
        assert (((walsh(a) - walsh(b)) ** 2).sum(axis=1) == size * ((a - b) ** 2).sum(axis=1)).all()
        entry, distance = nearest(walsh(a), walsh(b))
        plain = ((a[:, None] - b) ** 2).sum(axis=2)
        assert (entry == plain.argmin(axis=1)).all() and (distance == size * plain.min(axis=1)).all()


def test_coefficients_come_in_order_of_sign_changes():
    rows = walsh(np.eye(16, dtype=np.int64)).T
    assert [(row[1:] != row[:-1]).sum() for row in rows] == list(range(16))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_embeddings_match_plain_search(spark, folder, request):
    tables = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    codes, digest = plain_codes([(r.vec_id, r.embedding) for r in table])
    got = vector_codes_query(spark, tables).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(codes)
    assert {r.codebooks_sha256 for r in got} == {digest}
    label, total = {r.vec_id: r.label for r in table}, {}
    for key, (_, error) in codes.items():
        total[label[key]] = total.get(label[key], 0) + error
    assert all(r.label_error == total[label[r.vec_id]] for r in got)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0, -2.0, 0.25], "a"), (1, [0.5, 1.0, -2.0, 0.25], "a"), (2, None, "b"), (3, [1.0, None, 1.0, 1.0], "c")]
    rows += [(4, [1.0, nan, 1.0, 1.0], "d"), (5, [inf, 1.0, 1.0, 1.0], "e"), (None, [0.5], None), (7, [1e30, 0.0, 0.0, -1e30], "f")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    coded, books = compress_vectors(frame)
    got = sorted(coded.collect(), key=repr)
    assert coded.columns == ["vec_id", "code", "error"]
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 7] and {r.error for r in got} == {0}
    assert books.shape == (4, 4, 1)
    empty, books = compress_vectors(frame.limit(0))
    assert empty.count() == 0 and books.size == 0
