"""Jobs over stored headlines against brute force, on the odd tables and on small made-up rows."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fixtures import headline_row
from tidings import jobs, schemas
from tidings.operators import breadth, bursts, search, spelling
from tidings.operators.graph import core_numbers

EDGE = re.compile(r"""^[.,:;!?"'()\[\]]+|[.,:;!?"'()\[\]]+$""")


@pytest.fixture(scope="module")
def merged(spark, odd):
    """``(id, account, date, distinct words, headline)`` of both pollers' headlines."""
    rows = jobs.merge_archive(spark, odd).select("id", "account", "date", "headline").collect()
    return [(*r[:3], {w for w in re.split(r"\s+", r[3].lower()) if w}, r[3]) for r in rows]


def similar(a: set, b: set, threshold: float) -> bool:
    return len(a & b) >= threshold * len(a | b)


def test_revisions_equal_a_search_through_each_account(spark, odd, merged):
    by_account, expected = defaultdict(list), {}
    for i, account, date, words, _ in sorted((r for r in merged if r[3]), key=lambda r: (r[2], r[0])):
        for date_before, i_before, before in reversed(by_account[account]):
            if date - date_before > dt.timedelta(hours=48):
                break
            if similar(words, before, 0.5):
                expected[i] = (i_before, account, (date - date_before) // dt.timedelta(seconds=1), sorted(before - words), sorted(words - before))
                break
        by_account[account].append((date, i, words))
    found = {r["id"]: tuple(r)[1:] for r in jobs.headline_revisions(spark, odd).collect()}
    assert expected and found == expected


def test_front_page_equals_stories_by_brute_force(spark, odd, merged):
    by_day, group = defaultdict(list), {}
    for r in merged:
        if r[3]:
            by_day[r[2].date()].append(r)

    def root(i):
        while group.setdefault(i, i) != i:
            i = group[i]
        return i

    for day, rows in by_day.items():
        for a in rows:
            for b in rows + by_day.get(day + dt.timedelta(1), []):
                if a[1] != b[1] and similar(a[3], b[3], 0.7):
                    group[root(a[0])] = root(b[0])
    stories, pages = defaultdict(list), defaultdict(list)
    for r in merged:
        if r[0] in group:
            stories[root(r[0])].append(r)
    for rows in stories.values():
        lead = min(rows, key=lambda r: (r[2], r[0]))
        pages[lead[2].date()].append((-len({r[1] for r in rows}), lead[2], lead[0], lead[1], lead[4], len(rows), max(r[2] for r in rows)))
    expected = {(day, rank): (s[2], s[3], s[4], -s[0], s[5], s[6]) for day, found in pages.items() for rank, s in enumerate(sorted(found)[:10], 1)}
    assert expected and {tuple(r)[:2]: tuple(r)[2:] for r in jobs.daily_front_page(spark, odd).collect()} == expected


def one_edit(a: str, b: str) -> bool:
    drop = lambda s: {s[:i] + s[i + 1 :] for i in range(len(s))}
    changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    swapped = any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1))
    return a != b and (a in drop(b) or b in drop(a) or changed or swapped)


def test_misspelt_names_equal_a_comparison_of_everything(spark):
    names = ["Antwerpen", "Den Haag", "Gentt", "Über-Ich", "Jansen", "kort"]
    texts = [None, "", "Antwrepen en Antwerpe, ANTWERPEN", "DenHaag of Den Haagg of D en Haag", "Gent Gentt Gennt Gnett", "\"Uber-Ich\" Jansen Jansn Jansn", "Janssen kor", "Jan sen"]
    gaz = spark.createDataFrame([(f" {n} ", "GPE", n) for n in names] + [("Janssen", "MISC", "x"), ("Oslo12", "DATE", "x")], schemas.GAZETTEER)
    expected = Counter()
    for i, text in enumerate(texts):
        words = [w for w in (EDGE.sub("", t) for t in (text or "").split()) if w]
        for a in range(len(words)):
            for b in range(a + 1, len(words) + 1):
                written = " ".join(words[a:b])
                if written.lower() not in {n.lower() for n in [*names, "Janssen", "Oslo12"]}:
                    expected.update((i, written, n) for n in names if len(n) >= 5 and one_edit(written, n))
    found = spelling.misspelt_names(spark.createDataFrame(list(enumerate(texts)), "id long, headline string"), gaz)
    assert len(expected) > 8 and {tuple(r)[:3]: r["n_times"] for r in found.collect()} == dict(expected)
    assert spelling.misspelt_names(found.selectExpr("id", "written as headline"), gaz.limit(0)).count() == 0


def test_bursts_are_the_cheapest_states():
    draw = np.random.default_rng(4)
    gains = draw.normal(-0.3, 1.5, (60, 9)).round(1)
    found = bursts.bursting_days(gains, 1.2)
    every = np.asarray([[i >> d & 1 for d in range(9)] for i in range(512)], bool)
    starts = (every & ~np.pad(every, ((0, 0), (1, 0)))[:, :-1]).sum(1)
    for row, states in zip(gains, found):
        cost = starts * 1.2 - every @ row
        best = min(zip(cost.round(9), every.sum(1)))
        k = (every == states).all(1).argmax()
        assert (cost[k].round(9), states.sum()) == best


def test_burst_of_a_made_up_lemma(spark):
    rows = []
    for d in range(1, 29):
        for i in range(20):
            row = list(headline_row(100 * d + i, "a", f"2021-03-{d:02d} 09:00:00"))
            row[12] = ["storm", "storm"] if i < (15 if 10 <= d <= 12 else 1) else [None]
            rows.append(tuple(row))
    (burst,) = bursts.entity_bursts(spark.createDataFrame(rows, schemas.HEADLINES)).collect()
    assert (burst["lemma"], str(burst["start_day"]), str(burst["end_day"]), burst["n_headlines"]) == ("storm", "2021-03-10", "2021-03-12", 45)
    p = 70 / 560
    assert burst["strength"] == pytest.approx(3 * (15 * math.log(2) + 5 * math.log((1 - 2 * p) / (1 - p))))
    assert bursts.entity_bursts(spark.createDataFrame([], schemas.HEADLINES)).count() == 0


def test_search_ranks_by_relevance_and_keeps_phrases(spark, workdir):
    texts = ["Brand in de haven van Gent", "de haven brand", "in in de de haven", None, "...", "Haven: DE haven, de stad", "brand"]
    searches = [(1, ["Brand haven", None], None), (2, None, "de haven"), (3, [], None), (4, None, "in de haven"), (5, ["gent"], "de haven van"), (6, ["oslo"], ""), (7, None, "haven de haven")]
    search.build_index(spark.createDataFrame(list(enumerate(texts)), "id long, headline string"), f"{workdir}/index", buckets=3)
    table = spark.createDataFrame(searches, "search_id long, words array<string>, phrase string")
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    docs = {i: split(t) for i, t in enumerate(texts) if split(t)}
    mean = sum(map(len, docs.values())) / len(docs)
    expected = []
    for key, words, phrase in searches:
        p, scores = split(phrase), []
        terms = {w for x in words or [] for w in split(x)} | set(p)
        for i, d in docs.items():
            if terms & set(d) and (not p or any(d[k : k + len(p)] == p for k in range(len(d)))):
                df = {t: sum(t in x for x in docs.values()) for t in terms}
                score = sum(math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * d.count(t) / (d.count(t) + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in terms if t in d)
                scores.append((-round(score, 6), i))
        expected += [(key, rank, i, pytest.approx(-s)) for rank, (s, i) in enumerate(sorted(scores), 1)]
    found = sorted(tuple(r) for r in search.ranked_search(spark, f"{workdir}/index", table).collect())
    assert found == expected


def test_parts_of_the_headlines_name_only_their_best(spark, workdir, monkeypatch):
    """Searches for words that most headlines hold; all texts are made up."""
    monkeypatch.setattr(search, "PART_TEXTS", 60)
    monkeypatch.setattr(search, "PART_SEARCHES", 2)
    rnd = random.Random(3)
    docs = {i: rnd.choices(["de", "haven", "brand", "gent", "storm", "kust"], [30, 20, 9, 3, 2, 1], k=rnd.randint(2, 9)) for i in range(400)}
    searches = [(1, ["de"], None), (2, ["de", "haven", "storm"], None), (3, ["kust", "brand", "de"], None), (4, ["gent"], "de haven de"), (5, ["de", "gent", "storm", "kust"], None)]
    search.build_index(spark.createDataFrame([(i, " ".join(d)) for i, d in docs.items()], "id long, headline string"), f"{workdir}/index", buckets=3)
    mean, expected = sum(map(len, docs.values())) / len(docs), []
    for key, words, phrase in searches:
        p = (phrase or "").split()
        idf = {t: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for t in {*words, *p} for n in [sum(t in d for d in docs.values())]}
        score = lambda d: round(sum(x * 2.2 * d.count(t) / (d.count(t) + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t, x in idf.items()), 6)
        held = [(-score(d), i) for i, d in docs.items() if idf.keys() & set(d) and (not p or any(d[k : k + len(p)] == p for k in range(len(d))))]
        expected += [(key, rank, i, pytest.approx(-s, abs=2e-6)) for rank, (s, i) in enumerate(sorted(held)[:10], 1)]
    found = search.ranked_search(spark, f"{workdir}/index", spark.createDataFrame(searches, "search_id long, words array<string>, phrase string"))
    assert sorted(tuple(r) for r in found.collect()) == expected
    # No row is made for a search and a headline before the best are chosen.
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()


def test_summaries_of_earlier_days_stay(spark, workdir):
    def day(d, lemmas):
        row = list(headline_row(d, "a", f"2021-03-{d:02d} 09:00:00"))
        row[12] = lemmas
        return spark.createDataFrame([tuple(row)], schemas.HEADLINES).selectExpr("*", "'x' as country")

    path = f"{workdir}/summaries"
    read = lambda: spark.read.schema("country string, lemmas binary, day date").parquet(path)
    breadth.add_summaries(day(1, ["a", "b", None]).unionByName(day(2, None)), path)
    before = {r["day"]: r["lemmas"] for r in read().collect()}
    breadth.add_summaries(day(5, ["b", "c"]), path)
    assert before.items() <= {r["day"]: r["lemmas"] for r in read().collect()}.items()
    assert [r["n_distinct"] for r in breadth.distinct_in_range(read(), 2).orderBy("day").collect()] == [2, 2, 0, 0, 2]
    assert [r["n_distinct"] for r in breadth.distinct_in_range(read(), 9).orderBy("day").collect()] == [2, 2, 2, 2, 3]


def test_core_numbers_equal_peeling(spark):
    draw = np.random.default_rng(8)
    edges = {(int(a), int(b)) for a, b in draw.zipf(1.6, (400, 2)) % 60}
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = core[v] = max(k, len(left[v]))
        for u in left.pop(v):
            left[u].discard(v)
    found = core_numbers(spark.createDataFrame(sorted(edges), "src long, dst long")).collect()
    assert {r["node"]: (r["n_neighbours"], r["core"]) for r in found} == {v: (len(n), core[v]) for v, n in near.items()}
