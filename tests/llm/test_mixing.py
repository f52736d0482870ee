import random

import pytest

from shoplake.llm import mixing as M


DOMAINS = {"web": ["src0", "src1", "src2"], "reference": ["src3", "src4"]}  # made up for the tests
WEIGHTS = M.WEIGHTS | {"domain": {"web": 5.0, "reference": 3.0}}


def fill(budget, nodes):
    """Water level among siblings {name: (weight, has)}: pour by weight, and pour again what did not fit."""
    got = dict.fromkeys(nodes, 0.0)
    while budget > 1e-6:
        open_ = {n: w for n, (w, has) in nodes.items() if has - got[n] > 1e-9}
        if not open_:
            break
        rest = 0.0
        for n, w in open_.items():
            part = budget * w / sum(open_.values())
            taken = min(part, nodes[n][1] - got[n])
            got[n] += taken
            rest += part - taken
        budget = rest
    return got


def made_up(spark, seed=1):
    """Documents made up for the test: sources of very different size."""
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        source = f"src{min(int(rng.expovariate(0.4)), 19)}"
        rows.append((i, rng.choice(["en", "en", "en", "de", "fr"]), source, "w " * rng.randint(0, 40), "x"))
    return rows, spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, tokens string")


@pytest.mark.parametrize("share, epochs", [(0.5, 1), (1.0, 2), (5.0, 3)])
def test_budgets_and_prefixes(spark, share, epochs):
    rows, docs = made_up(spark)
    domain = {s: d for d, names in DOMAINS.items() for s in names}
    tokens = {r[0]: r[3].count("w") for r in rows}
    has = {}
    for i, lang, source, _, _ in rows:
        leaf = domain.get(source, M.OTHER_DOMAIN), lang, source
        has[leaf] = has.get(leaf, 0) + tokens[i]

    def level(prefix, budget):
        depth = len(prefix)
        if depth == 3:
            return {prefix: budget}
        names = {leaf[depth] for leaf in has if leaf[:depth] == prefix}
        given = fill(budget, {n: (WEIGHTS[M.LEVELS[depth]].get(n, 1.0),
                                  epochs * sum(t for leaf, t in has.items() if leaf[: depth + 1] == (*prefix, n))) for n in names})
        return {leaf: b for n in names for leaf, b in level((*prefix, n), given[n]).items()}

    want = level((), share * sum(tokens.values()))
    chosen = M.mix_sources(docs, budget_share=share, max_epochs=epochs, epoch="epoch", domains=DOMAINS, weights=WEIGHTS)
    assert chosen.columns == [*docs.columns, "epoch"]
    got, seen = {}, set()
    for r in chosen.collect():
        leaf = domain.get(r["source"], M.OTHER_DOMAIN), r["lang"], r["source"]
        got[leaf] = got.get(leaf, 0) + tokens[r["doc_id"]]
        assert (r["doc_id"], r["epoch"]) not in seen and r["epoch"] <= epochs
        seen.add((r["doc_id"], r["epoch"]))
    for leaf, budget in want.items():
        assert budget - 40 < got.get(leaf, 0) <= budget + 0.51  # the next document would not have fit


def test_same_seed_same_choice(spark):
    _, docs = made_up(spark)
    pick = lambda seed: {r["doc_id"] for r in M.mix_sources(docs, budget_share=0.3, max_epochs=1, seed=seed).collect()}
    assert pick(1) == pick(1) != pick(2)


def test_zero_weight_leaves_a_group_out(spark):
    _, docs = made_up(spark)
    for weights in ({"lang": {"de": 0.0}}, {"domain": {"web": 0.0}, "lang": {"de": 0}}):
        chosen = M.mix_sources(docs, weights=weights, domains=DOMAINS, domain="part")
        assert chosen.where("lang = 'de'").count() == 0 < chosen.where("lang = 'fr'").count()
        assert chosen.where("part = 'web'").count() == 0 or "domain" not in weights
    assert M.mix_sources(docs, weights={"lang": dict.fromkeys(["en", "de", "fr"], 0.0)}).count() == 0


def test_query_takes_whole_leaves_of_each_size(spark, sf_dir):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = M.mixed_sources(spark, sf_dir).collect()
    total, by_source, longest = 0, {}, {}
    for r in docs.values():
        n = len((r["text"] or "").split())
        total, by_source[r["source"]] = total + n, by_source.get(r["source"], 0) + n
        longest[r["lang"], r["source"]] = max(n, longest.get((r["lang"], r["source"]), 0))
    for r in rows:
        share = by_source[r["source"]] / total
        assert r["domain"] == ("large" if share >= 0.1 else "medium" if share >= 0.01 else "small")
        assert r["epoch"] in (1, 2) and r["source"] == docs[r["doc_id"]]["source"]
    assert len(rows) == len({(r["doc_id"], r["epoch"]) for r in rows})
    # the budget is as many tokens as there are; each leaf stops before the document that would not fit
    assert total - sum(longest.values()) < sum(r["n_tokens"] for r in rows) <= total


def test_odd_rows(odd_docs, no_docs):
    assert M.mix_sources(odd_docs).columns == odd_docs.columns
    assert M.mix_sources(odd_docs, budget_share=9.0, max_epochs=1).count() == odd_docs.count()
    assert M.mix_sources(no_docs).count() == 0
