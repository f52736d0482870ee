import random
from collections import defaultdict

from shoplake.llm import boilerplate as B


def by_hand(rows, min_sites=B.MIN_SITES, wide_share=B.WIDE_SHARE):
    """doc -> (text, lines removed), with plain sets."""
    sites, first = defaultdict(set), {}
    for doc, site, text in rows:
        for line in (text or "").split("\n"):
            if line := line.strip(B.BLANK):
                sites[line].add(site)
                first[line] = min(first.get(line, doc), doc)
    wide = max(min_sites, wide_share * len({site for _, site, _ in rows} - {None}))
    out = {}
    for doc, _, text in rows:
        if text is None:
            out[doc] = (None, 0)
            continue
        lines, run, gone = text.split("\n"), [], set()
        for i, line in enumerate([x.strip(B.BLANK) for x in lines] + ["\0"]):
            if not line:
                continue
            spread = len(sites[line] - {None})
            if spread >= min_sites and first[line] != doc:
                run.append(i)
                if spread >= wide and len(line.split()) >= B.LONG_WORDS:
                    gone.add(i)
            else:
                long = [j for j in run if len(lines[j].split()) >= B.LONG_WORDS]
                if long and sum(len(lines[j].split()) for j in run) >= B.PASSAGE_WORDS:
                    gone |= set(range(long[0], long[-1] + 1))
                run = []
        out[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_all_documents_match_a_plain_count(spark, sf_dir):
    rows = [(r["doc_id"], r["source"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in B.documents_without_boilerplate(spark, sf_dir).collect()}
    want = by_hand(rows)
    assert got == want and sum(n for _, n in want.values()) > 0


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return {r["doc_id"]: r["text"] for r in B.remove_shared_lines(docs, **options).collect()}


PASSAGE = "\n".join(" ".join(f"w{i}x{k}" for k in range(11)) for i in range(3))  # 33 words


def test_threshold_is_exact_and_one_copy_stays(spark):
    # 400 and 399 sites: the sketches alone could not tell these passages apart
    fewer = PASSAGE.replace("x", "y")
    rows = [(i, f"site{i}", f"{PASSAGE}\n own {i}" + (f"\n{fewer}" if i else "")) for i in range(400)]
    got = cleaned(spark, rows, min_sites=400)
    assert got[0] == f"{PASSAGE}\n own 0" and got[7] == f" own 7\n{fewer}"


def test_a_large_site_does_not_hide_repeats(spark):
    # made up: 20 copies of a passage, most of them on one site; a saying that three sites share by chance
    rows = [(i, f"site{i if i < 7 else 0}", f"own {i}\n{PASSAGE}" + ("\na saying" if i < 3 else "")) for i in range(20)]
    got = cleaned(spark, rows)
    assert got[0] == f"own 0\n{PASSAGE}\na saying"
    assert got[2] == "own 2\na saying" and got[19] == "own 19"


def test_ordinary_short_lines_stay(spark):
    # made-up code and letters on eight sites; every short line is on all of them
    rows = [(i, f"site{i}", f"def f{i}():\n  if x:\n    return None\n  }}\n  return {i}\n\nThank you.") for i in range(8)]
    assert cleaned(spark, rows) == {i: text for i, _, text in rows}


def test_ten_thousand_sites(spark):
    """Made-up pages: own prose among common lines of code and talk; a notice on 3 % and a banner on 60 % of the sites."""
    rng = random.Random(7)
    common = ["}", "{", "else:", "return None", "Thank you.", "Read more", "import os", "Yes.", "No.", "end", "if x:", "try:",
              "for i in range(n):", "All rights reserved", "def main():", "Best regards,", "pass", "See also", "Hello,", "int i = 0;"]
    banner = "We use cookies to make this site better"
    rows, clean, planted = [], 0, 0
    for i in range(10_000):
        own = [f"own line {i} {k} with some words" if rng.random() < 0.5 else rng.choice(common) for k in range(12)]
        notice, top = i % 33 == 1, rng.random() < 0.6
        clean += len(own)
        planted += 3 * notice + top
        rows.append((i, f"site{i}", "\n".join([banner] * top + own[:6] + [PASSAGE] * notice + own[6:])))
    got = cleaned(spark, rows)
    left = sum(line == banner or line in PASSAGE for text in got.values() for line in text.split("\n") if len(line) > 30)
    kept = sum(len(text.split("\n")) for text in got.values()) - left
    assert left <= 4  # the first copies: all other planted lines went
    assert kept >= 0.999 * clean and planted > 6000


def test_odd_rows(odd_docs, no_docs):
    got = B.remove_shared_lines(odd_docs, min_sites=1)
    assert got.columns == odd_docs.columns and got.count() == odd_docs.count()
    assert got.where("doc_id is null").first()["text"] == "no id here"
    assert B.remove_shared_lines(no_docs).count() == 0
