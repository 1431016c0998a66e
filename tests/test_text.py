"""Text cleaning and dictionary annotation on hand-written cases."""

import re

import pytest
from pyspark.sql import functions as F

from tidings.functions import text
from tidings.operators import entities

# Invented headlines; spaces in the expected values are significant.
CLEANING = [
    ("BREAKING NEWS: brand in Gent", " NEWS: brand in Gent"),
    ("LIVEBLOG | Storm op de Noordzee", "  Storm op de Noordzee"),
    ("Oliver Maes bezoekt Den Haag", "Or Maes bezoekt Den Haag"),
    ("[video] Anna Peeters opent het Atomium [update]", " Anna Peeters opent het Atomium "),
    ("Analyse (premium) van de Europese Unie", "Analyse () van de Europese Unie"),
    ("RT @krant Belgen naar de Olympische Spelen https://example.org/a", "Belgen naar de Olympische Spelen"),
    ("Gent wint van Gent :) example.org/sport", "Gent wint van Gent"),
    ("#België telt 12 nieuwe\ncafés op maandag", "#België telt 12 nieuwe cafés op maandag"),
    ("https://example.org/only", ""),
    ("li[x]ve en [open", "live en [open"),
    (None, ""),
    ("Weer\u2028live\r\nnieuws  www.example.org/x", "Weer  nieuws"),
    ("FAV dit :-D en ;P", "dit en"),
]

GAZETTEER = [
    ("Gent", "GPE", "Gent"),
    ("Den Haag", "GPE", "Den Haag"),
    ("Anna Peeters", "PERSON", "Anna Peeters"),
    ("Oliver Maes", "PERSON", "Oliver Maes"),
    ("Europese Unie", "ORG", "Europese Unie"),
    ("Europese", "NORP", "Europees"),
    ("Belgen", "NORP", "Belg"),
    ("Olympische Spelen", "EVENT", "Olympische Spelen"),
    ("Noordzee", "LOC", "Noordzee"),
    ("Atomium", "FAC", "Atomium"),
    ("maandag", "DATE", "maandag"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "id long, t string")
    got = dict(df.select("id", text.clean_text(F.col("t")).alias("h")).collect())
    for i, (_, expected) in enumerate(CLEANING):
        assert got[i] == expected, (CLEANING[i][0], got[i])


def test_boilerplate_matches_python_re(spark):
    # Invented strings around the newsroom keywords, including case folding edge cases.
    samples = ["Liveblog over live", "BREAKING news", "x|y|z", "[a]b[c]", "LİVE en lıve", "(Premium)", "breakingbreaking news"]
    pattern = re.compile(text.BOILERPLATE, re.IGNORECASE)
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(F.regexp_replace("s", text.BOILERPLATE_FLAGS + text.BOILERPLATE, "")).collect()]
    assert got == [pattern.sub("", s) for s in samples]


def test_entity_cases(spark):
    gaz = spark.createDataFrame(GAZETTEER, "surface string, label string, lemma string")
    heads = [(i, expected) for i, (_, expected) in enumerate(CLEANING[:10])]
    df = spark.createDataFrame(heads, "id long, headline string")
    out = entities.lemma_arrays(df, gaz)
    rows = {r["id"]: r.asDict() for r in out.collect()}
    assert rows[0]["locations"] == ["Gent"]
    assert rows[1]["places"] == ["Noordzee"]
    assert rows[2]["persons"] == [] and rows[2]["locations"] == ["Den Haag"]
    assert rows[3]["persons"] == ["Anna Peeters"] and rows[3]["objects"] == ["Atomium"]
    assert rows[4]["organisations"] == ["Europese Unie"] and rows[4]["groups"] == []
    assert rows[5]["groups"] == ["Belg"] and rows[5]["events"] == ["Olympische Spelen"]
    assert rows[6]["locations"] == ["Gent", "Gent"]
    for i in (7, 8, 9):
        assert all(rows[i][c] == [] for c in ("locations", "persons", "organisations", "events", "groups", "places", "objects"))


def test_annotation_rules(spark):
    gaz = spark.createDataFrame(
        [("A B", "ORG", "ab"), ("B C D", "LOC", "bcd"), ("A", "GPE", "a"), ("X", "PERSON", "x1"), ("X", "GPE", "x2"),
         (" Y ", "FAC", "y"), ("A B", "ORG", "ab")],
        "surface string, label string, lemma string",
    )
    docs = spark.createDataFrame(
        [(1, "A B C D"), (2, "(X) and A, Y."), (3, ""), (4, "a b")], "id long, headline string"
    )
    got = {r["id"]: [(e["label"], e["lemma"]) for e in r["entities"]] for r in entities.annotate_with_gazetteer(docs, gaz).collect()}
    # The longest match wins over an earlier shorter one; what it overlaps is dropped, and a
    # shorter match that no longer overlaps anything chosen is kept.
    assert got[1] == [("GPE", "a"), ("LOC", "bcd")]
    # Edge punctuation is stripped; a surface with two pairs yields both, ordered by label.
    assert got[2] == [("GPE", "x2"), ("PERSON", "x1"), ("GPE", "a"), ("FAC", "y")]
    assert got[3] == [] and got[4] == []


def test_model_backend_annotates_every_row(spark):
    df = spark.createDataFrame([(1, "Ann in Gent"), (2, None), (3, "")], "id long, headline string")
    load = lambda: lambda text: [("PERSON", w.lower()) for w in text.split() if w.istitle()]
    found = {r["id"]: [tuple(e) for e in r["entities"]] for r in entities.annotate_with_model(df, load).collect()}
    assert found == {1: [("PERSON", "ann"), ("PERSON", "gent")], 2: [], 3: []}


@pytest.mark.parametrize(
    "raw,tags,handles,repost",
    [
        ("RT @Krant: #Gent en #gent_2 #Über", ["gent", "gent_2", "über"], ["krant"], True),
        ("  RT @x hoi", [], ["x"], True),
        ("RTL @a", [], ["a"], False),
        (None, [], [], False),
    ],
)
def test_token_helpers(spark, raw, tags, handles, repost):
    df = spark.createDataFrame([(raw,)], "t string")
    r = df.select(text.hashtags(F.col("t")), text.mentions(F.col("t")), text.is_repost(F.col("t"))).collect()[0]
    assert list(r[0]) == tags and list(r[1]) == handles and r[2] is repost


def test_clean_posts_keys_agree(spark, odd):
    from compare import diff
    from tidings import jobs
    from tidings.operators import cleaning

    posts = jobs._posts(spark, odd)
    gaz = jobs._tables(spark, odd, "gazetteer")[0]
    by_line = cleaning.clean_posts(posts, gaz).collect()
    by_text = cleaning.clean_posts(posts.drop("line_no"), gaz).collect()
    assert len(by_line) == posts.count()
    assert diff(by_line, by_text) == ""


def test_model_backend_loads_once_per_worker(spark, workdir):
    import os

    log = os.path.join(workdir, "loads.txt")

    def load():
        # A made-up stand-in for a statistical model: capitalised words are persons.
        with open(log, "a") as f:
            f.write("load\n")
        return lambda t: [("PERSON", w) for w in t.split() if w[:1].isupper()]

    rows = [(i, f"Anna en Piet {i} zien Gent") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, headline string").repartition(64)
    out = {r["id"]: [(e["label"], e["lemma"]) for e in r["entities"]] for r in entities.annotate_with_model(df, load).collect()}
    assert out[7] == [("PERSON", "Anna"), ("PERSON", "Piet"), ("PERSON", "Gent")] and len(out) == 2000
    assert 1 <= len(open(log).read().split()) <= spark.sparkContext.defaultParallelism
