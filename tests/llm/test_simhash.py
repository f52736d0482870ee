import random

import xxhash

from shoplake.llm import simhash as S


def by_hand(text, shingle=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """doc -> smallest doc reachable over fingerprints at most 2 bits apart, by comparing all pairs."""
    root = {d: d for d in prints}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d
    docs = sorted(prints)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: top(d) for d in docs}


def test_fingerprints():
    for text in ["", " \n", "One", "one TWO", "A b c", "É é x Y z z z z", "a b\tc\x0bd e " * 99]:
        assert S.fingerprint(text) == by_hand(text)


def test_groups_over_tables(spark, sf_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    prints = {d: by_hand(t) for d, t in texts.items()}
    want = smallest_reachable(prints)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in S.near_duplicate_groups(spark, sf_dir).collect()}
    assert got == {d: (prints[d], want[d]) for d in texts}


def test_crowded_blocks_link_the_same_groups(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(40)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    distinct = spark.createDataFrame(signed, "fingerprint long")
    want = smallest_reachable({p[0]: p[0] % 2**64 for p in signed})
    for paired_out in (2, 64):
        roots = {r["node"]: r["root"] for r in S.connected_components(S.close_links(distinct, paired_out=paired_out)).collect()}
        assert {p[0]: roots.get(p[0], p[0]) for p in signed} == want


def test_odd_rows(odd_docs, no_docs):
    groups = S.near_duplicates(odd_docs)
    assert groups.count() == odd_docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in groups.collect()}
    assert by_id[0] == by_id[1] == by_id[2] == by_id[3] == 0 and by_id[40] == 7
    kept = S.keep_first_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where("doc_id is null").count() == 1 and kept.where("doc_id = 40").count() == 0
    assert S.keep_first_of_each(no_docs).count() == 0
