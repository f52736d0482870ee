import numpy as np
import pytest

from shoplake.llm import token_files as T


@pytest.mark.parametrize("block_bytes", [4, 6, 64, 1 << 20])
def test_lengths_whatever_the_blocks(spark, tmp_path, block_bytes):
    rng, want = np.random.default_rng(block_bytes), {}
    for name in ("a", "b", "c", "none"):
        sizes = rng.integers(0, 9, 40) if name != "none" else []
        ids = [i for n in sizes for i in [*rng.integers(1, 99, n), 0]]
        open_end = [5, 6, 7] if name == "b" else []
        (tmp_path / name).write_bytes(np.array([*ids, *open_end], "<u2").tobytes())
        want[name] = [(int(n), True) for n in sizes] + ([(3, False)] if open_end else [])
    rows = T.document_lengths(spark, str(tmp_path), 0, block_bytes=block_bytes).collect()
    for name, sizes in want.items():
        mine = sorted((r for r in rows if r["file"].endswith(f"/{name}")), key=lambda r: r["document"])
        assert [(r["n_tokens"], r["ended"]) for r in mine] == sizes
        assert [r["document"] for r in mine] == list(range(len(sizes)))
        assert [r["start"] for r in mine] == [sum(n + 1 for n, _ in sizes[:i]) for i in range(len(sizes))]


def test_a_file_larger_than_spark_hands_over(spark, tmp_path):
    # made up: 2 GB of id 0 as a hole that takes no disk space, then two ends
    n = (1 << 30) + 5
    with open(tmp_path / "100% large", "wb") as file:
        file.truncate(2 * n)
        file.seek(2 * n)
        file.write(np.array([7, 3, 7], "<u2").tobytes())
    rows = T.document_lengths(spark, str(tmp_path), 7, block_bytes=16 << 20).orderBy("document").collect()
    assert [(r["start"], r["n_tokens"], r["ended"]) for r in rows] == [(0, n, True), (n + 1, 1, True)]


def test_other_stores(spark, tmp_path):
    (tmp_path / "x").write_bytes(np.array([5, 5, 0, 5], "<u2").tobytes())
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tokens.link./in", f"file://{tmp_path}")
    for open_file in (None, lambda path: open(path.replace("viewfs://tokens/in", str(tmp_path)), "rb")):
        rows = T.document_lengths(spark, "viewfs://tokens/in", 0, block_bytes=4, open_file=open_file).orderBy("document").collect()
        assert [(r["n_tokens"], r["ended"]) for r in rows] == [(2, True), (1, False)]


def test_a_cut_token_is_an_error(spark, tmp_path):
    (tmp_path / "x").write_bytes(b"\1\0\0")
    with pytest.raises(Exception, match="ends within a token"):
        T.document_lengths(spark, str(tmp_path), 0).collect()
