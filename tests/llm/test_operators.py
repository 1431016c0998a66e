"""The corpus operators against brute force, round trips and small made-up rows."""

import hashlib
import itertools
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm import hamming, html_text, lattice, links, mixing, ngram_join, packing, secrets, toxicity, vector_links, warc
from tidings.llm.common import prepare

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot string, node string, digest string, word string"


@pytest.fixture()
def docs(spark):
    """Made-up documents: nulls, empties, ties, repeated rows and columns that clash with internal names."""
    prepare(spark)
    long_text = " ".join(f"word{i % 700}" for i in range(9_000))
    near = [f"w{i}" for i in range(200)]
    texts = [None, "", "   ", "one two three", "one two three", "Alpha beta  gamma\tdelta epsilon zeta", "alpha beta gamma delta epsilon zeta", long_text, " ".join(near), " ".join(near[:199] + ["changed"]), " ".join(near[:100])]
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 2}", None, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, "one two three", *rows[0][2:]), (None, None, *rows[0][2:])], DOCS)


@pytest.fixture()
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_packing_keeps_every_token_once(docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, end_id=2, size=512).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null and doc_id <> 5").collect()}
    for doc_id, text in texts.items():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [i for part in own.ids for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert own.doc_tokens.unique().tolist() == [len(ids)]
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.asarray(r.ids, "<u4").tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 512
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
    assert packing.pack(docs.limit(0), path, end_id=2).count() == 0


@pytest.mark.parametrize("text", ["Don't !!'s 12a² ΟΔΣ İx", "a<|endoftext|>b", "x\x1cy ​ ź é", "\U0001f642\U0001f642 hi １２"])
def test_cached_words_give_the_tokenizers_own_ids(tokenizer_dir, text):
    encoder = packing.WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    assert encoder.encode([text]) == encoder.encode([text]) == [encoder._whole(text)]


def test_balanced_placing_pads_less_than_one_sequence():
    lengths = np.random.default_rng(0).integers(1, 300, 500)
    placed = packing.place(lengths, 128, 1.0, 1 / 128)
    assert sum(p[2] for p in placed) == lengths.sum()
    assert 1 + max(p[3] for p in placed) == -(-lengths.sum() // 128)


def test_main_text_leaves_page_furniture_out(spark):
    body = "The history of the house is told in the words of the people who lived in it for a long time."
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><header><a href='/'>Home</a></header>"
        f"<div class='cookie-notice'>{body}</div><div id=main><h1>A &amp; B</h1><p>{body}<br>It\n goes  on.<p>Short.</p>"
        f"<div class='comments'><p>{body}</p></div></div><form>{body}</form><aside>{body}</aside><footer>{body}</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<p>a <b>b"), (4, "u", "<article><p>Only this.</article>")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in html_text.extract_main_text(pages).collect()}
    assert found[1]["text"] == f"A & B\n{body} It goes on.\nShort."
    assert found[1]["n_chars"] == len(found[1]["text"])
    assert found[2]["text"] == found[3]["text"] == ""
    assert found[4]["text"] == "Only this."


@pytest.mark.parametrize(
    "text",
    [
        "Historia tego starego domu jest opowiedziana słowami ludzi, którzy przez długi czas mieszkali tam razem z dziećmi.",
        "История этого старого дома рассказана словами людей, которые долгое время жили там вместе со своими детьми.",
        "这座老房子的历史是由长期住在那里的人们用自己的话讲述的，他们和孩子们一起生活了很多年。",
    ],
)
def test_main_text_in_languages_without_stop_words(text):
    links = "<ul><li><a href='/1'>One of the other stories</a></li></ul>"
    assert html_text.main_text(f"<body>{links}<div><p>{text}</p><p>{text}</p></div>{links}</body>") == f"{text}\n{text}"


def test_main_text_inside_elements_named_like_furniture():
    body = "The history of the house is told in the words of the people who lived in it for a long time."
    other = f"<div class='comments'><article class='comment'><p>No: {body}</p></article></div>"
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<div class='page widget'><div id='search'><article>", "</article></div></div>"), ("<form id='f'><h1>", "</h1></form>")]:
        assert html_text.main_text(f"<body>{start}<p>{body}</p>{other}{end}</body>") == body
    teasers = f"<div class='related'><article><p>No: {body}</p></article></div>"
    assert html_text.main_text(f"<body><h1>Title</h1><p>{body}</p>{teasers}{other}</body>") == f"Title\n{body}"
    assert html_text.main_text(f"<body><div class='cookie-notice'><p>{body}</p></div></body>") == ""


def test_main_text_keeps_captions_and_linked_paragraphs_of_the_article():
    body = "The history of the house is told in the words of the people who lived in it for a long time."
    menu = "<ul><li><a href='/1'>One of the other stories</a></li></ul>"
    page = f"<article><p>{body}</p><figure><img src=x><figcaption>The house.</figcaption></figure><p><a href=x>{body}</a></p></article>{menu}"
    assert html_text.main_text(page) == f"{body}\nThe house.\n{body}"
    assert html_text.main_text(f"<section title='the hidden house' data-x='class=ads'><p>{body}</p></section>") == body
    for attribute in ("hidden", "aria-hidden=TRUE", "style='color: red; display : none'"):
        assert html_text.main_text(f"<section {attribute}><p>{body}</p></section>") == ""


@pytest.mark.parametrize("part", ["<a ", '<a "', '<a ">', "<a<", "<div class=ads>", "<!--", "<script>", "<a '\"", "</div><div>", "&#", "<a x='"])
def test_broken_pages_take_linear_time(part):
    import time

    start = time.perf_counter()
    html_text.main_text(part * (1_000_000 // len(part)))
    html_text.main_text(part * (1_000_000 // len(part)) + ">")
    assert time.perf_counter() - start < 10


def test_pages_in_tables_with_odd_rows(spark):
    body = "The history of the house is told in the words of the people who lived in it for a long time."
    rows = [(1, "u", f"<p>{body}</p>" * 20_000, "x", "x"), (2, None, f"<p>{body}", "x", "x"), (2, None, f"<p>{body}", "x", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars string")
    found = html_text.extract_main_text(pages)
    assert sorted((r["page_id"], r["n_chars"]) for r in found.collect()) == [(1, 20_000 * (len(body) + 1) - 1), (2, len(body)), (2, len(body))]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("weights, blocks", [([999, 1], 0.5), ([3, 1], 0.5), ([1.009, 1], 0.5), ([5, 2, 1.3, 0.4], 1), ([1] * 7, 1), ([50] + [1] * 50, 1), ([1 / (i + 1) for i in range(40)], 1.25)])
def test_mixing_keeps_to_the_given_weights(spark, weights, blocks):
    slots = 50_000
    share = np.asarray(weights) / sum(weights)
    rows = spark.createDataFrame([(str(i) if i else None, float(w)) for i, w in enumerate(weights)], "source string, weight double")
    most = F.ceil(F.col("weight") / sum(weights) * slots).cast("int") + 2
    tree = mixing.share_tree(rows).join(rows.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    runs = tree.repartition(8, "weight", "source").withColumn("k", F.explode(F.sequence(F.lit(0), most)))
    runs = runs.select(F.coalesce("source", F.lit("0")).cast("int").alias("i"), mixing.block_slot(F.col("steps"), F.col("k")).alias("slot")).where(F.col("slot") < slots).toPandas().sort_values("slot")
    assert runs.slot.tolist() == list(range(slots))
    for i, w in enumerate(share):
        assert np.abs((runs.i == i).cumsum() - w * (runs.slot + 1)).max() <= blocks + 1e-6


def test_mixing_keeps_every_row(docs):
    mixed = mixing.mix_sources(docs, block_rows=2).toPandas()
    assert len(mixed) == docs.count()
    assert (mixed.groupby("slot").source.nunique(dropna=False) == 1).all()
    assert not mixed.duplicated(["slot", "place"]).any()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_keeps_every_row_of_many_sources(spark):
    prepare(spark)
    few = spark.range(1_500).select("id", F.concat(F.lit("s"), F.col("id") % 750).alias("source"))
    hot = spark.range(1_500, 5_000).select("id", F.lit("hot").alias("source"))
    mixed = mixing.mix_sources(few.unionByName(hot).withColumnRenamed("id", "doc_id"), block_rows=1).toPandas()
    assert sorted(mixed.doc_id) == list(range(5_000))
    assert not mixed.duplicated("slot").any()
    # Until the small sources run out, the large one is within one block of its target.
    share = 3_500**0.5 / (3_500**0.5 + 750 * 2**0.5)
    first = mixed.sort_values("slot").head(1_000)
    assert (abs((first.source == "hot").cumsum() - share * (first.slot + 1)) < 1.25).all()
    assert first[first.source != "hot"].source.value_counts().between(1, 2).all()


def test_secrets_by_pattern_and_by_format(spark):
    # All credentials here are made up for the test.
    digits = np.random.default_rng(3)
    key = lambda n: "".join(digits.choice(list("0123456789abcdef"), n))
    rows = [(i, f"the extraordinary circumstances {i} token = {key(24)} end") for i in range(60)]
    bare = "9f3b" + key(20)
    rows += [(100, f"é see {bare} there"), (101, "secret: token: abcdefgh12"), (102, None), (103, ""), (104, "AKIA" + "Z9" * 7 + " " + "ab" * 16), (105, "a-very-long-hyphenated-word-no2"), (None, "PASSWORD='longenough1'")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in secrets.span_digest(secrets.scan_secrets(docs)).collect()}
    assert found[100]["spans"] == f"format:6:{6 + len(bare)}" and found[100]["n_assign"] == 0
    assert found[101]["spans"] == found[102]["spans"] == found[103]["spans"] == found[105]["spans"] == ""
    assert found[102]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[104]["spans"] == "access:0:18,hex:19:51"
    assert found[None]["spans"] == "assign:0:21"
    formats = secrets.learn_formats(secrets.scan(docs))
    assert secrets.redact(rows[60][1], formats) == "é see [secret] there"
    assert secrets.redact("clean", formats) == "clean" and secrets.redact(None, formats) is None


def test_archives_round_trip(spark, workdir):
    same = "<p>" + "x" * 200
    rows = [(3, "http://a/%0A", same), (1, "http://b/\n", same), (2, None, same), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, workdir)
    found = {r["page_id"]: r for r in warc.read_records(index, workdir).collect()}
    assert {i: f["url"] for i, f in found.items()} == {i: u for i, u, _ in rows}
    assert [found[i]["refers_to"] for i in range(1, 8)] == [None, 1, 1, None, None, None, None]
    for i, _, text in rows:
        payload = (text or "").encode()
        assert found[i]["payload"] == (None if i in (2, 3) else payload)
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 7"), workdir).collect()] == [7]


def test_close_ranges_are_one_read():
    assert warc.coalesce([(0, 10), (12, 5), (100, 5)], 4) == [[(0, 10), (12, 5)], [(100, 5)]]


def test_toxicity_learns_from_examples(spark):
    # "grumble" marks the made-up toxic texts.
    text = lambda i: f"plain words about things number{i % 7} " + ("grumble grumbling" if i % 4 == 0 else "garden flowers")
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(500, None), (501, ""), (502, "what grumbles")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None), (None, 1)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert all((score[i] >= 0.7) == (i % 4 == 0) for i in range(150, 200))
    assert score[502] > 0.7 and score[500] == score[501] < 0.7
    assert {r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels.limit(0))).collect()} == {0.0}


def test_toxicity_reads_whole_words():
    assert toxicity.terms('"Idiots, and') == toxicity.terms("idiots (AND)") and toxicity.terms("an ox!")["ox"] == 1
    assert toxicity.terms("这座老房子")["老房"] == 1
    assert not toxicity.terms(None) and toxicity.terms("ab " * 500_000)["ab"] == 500_000


def test_document_frequencies_cover_all_rows(spark):
    docs = spark.createDataFrame([(1, "one, two two"), (1, "one, two two"), (None, "(Two)"), (3, None), (4, "x" * 200 + " one")], "doc_id long, text string")
    assert toxicity.document_frequencies(docs.repartition(3), ["one", "two", "none"]) == (5, {"one": 3, "two": 3})
    assert toxicity.document_frequencies(docs.limit(0), ["one"]) == (0, {})


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(1)
    vocabulary = {f"t{i}": 1.0 + i / 10 for i in range(30)}
    rows = [{f"t{i}": int(draw.integers(1, 5)) for i in draw.choice(30, 4, replace=False)} for _ in range(500)]
    index = toxicity.ExampleIndex(np.arange(500), np.zeros(500, "f4"), np.ones(500, "f4"), rows, vocabulary)
    dense = index.postings.reshape(30, -1).T[:500]
    for row in rows[:40]:
        at, w = index.vector(row)
        _, cosine = index.nearest(at, w, 9)
        assert np.allclose(np.sort(cosine)[::-1], np.sort(dense[:, at] @ w)[::-1][:9], atol=1e-5)


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "bab"]
    model = lattice.Pieces(pieces, np.log(np.arange(1, 9) / 40), math.log(0.1))
    known = dict(zip(pieces, np.arange(1, 9) / 40))
    for word in ("a", "abab", "bbaba"):
        text, total = "▁" + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
            total += math.prod(known.get(text[a:b], 0) for a, b in zip([0, *ends], ends))
        assert model.log_likelihood([word.encode()])[0] == pytest.approx(math.log(total))
    used = model.expected_counts([b"abab"], np.asarray([2]))
    assert sum(n * len(p) for n, p in zip(used, pieces)) == pytest.approx(2 * len("▁abab"))


def test_text_likelihood_handles_odd_rows(docs, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    scored = lattice.learn_and_score(docs, docs, model).toPandas()
    assert len(scored) == docs.count() and (scored.score < 0).all() and (scored.n_known == scored.n_tokens).all()
    unseen = lattice.learn_and_score(docs, docs.limit(0), model).toPandas()
    assert (unseen.n_known == 0).all() and (unseen.base_score == 0).all() and np.isfinite(unseen.score).all()


def test_texts_make_their_own_words_likelier(spark, tokenizer_dir):
    prepare(spark)
    training = spark.createDataFrame([(i, "red green blue red" if i % 2 else "red blue") for i in range(20)], "doc_id long, text string")
    texts = ["", "red", "blue", "red blue red red blue", "unseen", "unseen unseen red"]
    scored = lattice.learn_and_score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), training, f"{tokenizer_dir}/piece_bpe_32k.model", group_col=None)
    score = {texts[r["doc_id"]]: r["score"] for r in scored.collect()}
    end, size = 10 ** score[""], 2_000.0
    for text in ("red blue red red blue", "unseen unseen red"):
        words, want = text.split(), math.log10(end)
        for i, w in enumerate(words):
            share = 10 ** score[w] / end / (1 - end)
            want += math.log10((words[:i].count(w) + size * share) / (i + size) * (1 - end))
        assert score[text] == pytest.approx(want, abs=1e-3)


def test_similar_documents_on_odd_rows(docs):
    value = lambda x: -1 if x is None else x
    found = sorted((value(r["doc_id"]), value(r["class_id"]), r["n_links"]) for r in ngram_join.similarity_classes(docs).collect())
    assert found == [(-1, -1, 0), (-1, 3, 2), (0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 2), (4, 3, 2), (5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 7, 0), (8, 8, 1), (9, 8, 1), (10, 10, 0)]
    assert ngram_join.similarity_classes(docs.limit(0)).count() == 0


def test_links_across_chunks_match_brute_force(spark):
    prepare(spark)
    draw = np.random.default_rng(5)
    texts = []
    for i in range(60):
        words = [f"w{j}" for j in range(120)]
        for j in draw.choice(120, int(draw.integers(0, 5)), replace=False):
            words[j] = f"x{draw.integers(1000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(ngram_join.shingles(t, 5).tolist()) for t in texts]
    links_ = [sum(len(a & b) / len(a | b) >= 0.8 for b in sets) - 1 for a in sets]
    for rows in (7, 1000):
        found = {r["doc_id"]: r["n_links"] for r in ngram_join.similarity_classes(docs, chunk_rows=rows).collect()}
        assert [found[i] for i in range(60)] == links_


def test_documents_with_a_common_passage_stay_apart(spark):
    """Made-up texts that share a passage share bands now and then, but only near copies are grouped."""
    prepare(spark)
    draw = np.random.default_rng(8)
    passage = [f"p{j}" for j in range(60)]
    texts = [" ".join(passage + [f"w{j}" for j in draw.integers(0, 10**6, 60)]) for _ in range(400)]
    texts += [t + " more" for t in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rows in (50, 4_000):
        found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.similarity_classes(docs, bucket_rows=rows).collect()}
        assert found == {i: (i - 400 if i >= 400 else i, int(i < 5 or i >= 400)) for i in range(405)}


def test_archives_take_hadoop_names_of_stores():
    assert [warc.store_uri(f) for f in ("s3a://b/x", "S3N://b/x", "s3://b/x", "hdfs://n/x", "file:/x", "/x")] == ["s3://b/x", "s3://b/x", "s3://b/x", "hdfs://n/x", "file:/x", "/x"]


def test_buckets_connect_what_brute_force_connects():
    draw = np.random.default_rng(1)
    bucket = np.sort(draw.integers(0, 12, 150))
    kinds = draw.integers(0, 256, (4, 64), "u1")
    marks = kinds[draw.integers(0, 4, 150)].copy()
    marks[draw.random(marks.shape) < 0.1] = 0
    size = draw.integers(90, 130, 150)
    candidates = ngram_join.Candidates([m.tobytes() for m in marks], size, 0.8, 1e-6)

    def groups(pairs):
        name = list(range(150))
        for a, b in pairs:
            old, new = name[b], name[a]
            name = [new if x == old else x for x in name]
        return {frozenset(i for i in range(150) if name[i] == x) for x in name}

    every = np.asarray([(a, b) for a, b in itertools.combinations(range(150), 2) if bucket[a] == bucket[b]])
    want = every[candidates.remaining(every[:, 0], every[:, 1])]
    one, other = ngram_join.connected_in_buckets(bucket, candidates)
    assert groups(zip(one.tolist(), other.tolist())) == groups(want.tolist())
    assert len(one) < 150 < len(want)


def test_vector_links_match_brute_force(spark):
    prepare(spark)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((8, 32))
    x = [(centres[i % 8] + 0.12 * draw.standard_normal(32)).tolist() for i in range(120)]
    rows = [(i, v, None if i % 40 == 39 else i % 2) for i, v in enumerate(x)] + [(200, None, 1), (201, [0.0] * 32, 1), (202, [float("nan")] * 32, 1), (203, x[0], 0), (None, x[0], 0)]
    found = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), chunk_rows=9).collect()}
    assert len(found) == len(rows)
    usable = {i: (np.asarray(v) / np.linalg.norm(v), label) for i, v, label in rows if i is not None and label is not None and i not in (200, 201, 202)}
    for i, (v, label) in usable.items():
        near = [j for j, (w, other) in usable.items() if j != i and other == label and v @ w >= 0.98]
        assert found[i]["n_links"] == len(near)
        assert found[i]["component_id"] <= min([i, *near])
    assert found[200]["n_links"] == found[201]["n_links"] == found[None]["n_links"] == 0


def test_code_search_is_exact(spark):
    draw = np.random.default_rng(4)
    x = draw.standard_normal((400, 64))
    x[50:90] = x[7]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0])], "vec_id long, v array<double>").select("vec_id", hamming.sign_code(F.col("v")).alias("code"))
    found = hamming.nearest_codes(table, table.where("vec_id % 20 = 0"), k=5, block_rows=150, query_rows=7).orderBy("query_id", "rank").toPandas()
    assert found.query_id.nunique() == 20
    bits = x >= 0
    for q, rows in found.groupby("query_id"):
        distance = (bits != bits[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(400), distance)).tolist() if i != q][:5]
        assert rows.vec_id.tolist() == best and rows.distance.tolist() == distance[best].tolist()


def test_bayesian_bound_keeps_pairs_at_the_threshold():
    for n in (16, 64):
        m = ngram_join.fewest_equal(n, 0.8, 1e-6)
        assert sum(math.comb(n, i) * 0.8**i * 0.2 ** (n - i) for i in range(m)) < 1e-5
    assert links.LINKS.startswith("node long")
