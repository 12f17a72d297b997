"""Exact searches and fill-in-the-middle against plain versions, over small tables with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import fill_middle, lexical_search, vector_search
from creditlake.llm.fill_middle import Chunks, Text, chunk_ends, fill_in_the_middle, restored
from creditlake.llm.lexical_search import search_documents
from creditlake.llm.vector_search import highest_products

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def ranked(items, docs, count):
    """Every score in full."""
    terms = {i: Counter(lowered(text)) for i, text in docs}
    documents, total = sum(1 for t in terms.values() if t), sum(sum(t.values()) for t in terms.values())
    holding = Counter(term for t in terms.values() for term in t)
    found = []
    for item, text in items:
        scores = []
        for doc, held in terms.items():
            length = 50 + 50 * sum(held.values()) * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * held[t] // (1000 * held[t] + 20 * length)) for t in set(lowered(text)) & set(held))
            scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1) if score]
    return sorted(found)


def made_up_texts(count):
    pick = random.Random(5)
    vocabulary = ["Été", "straße", "I", "i", "ÉTÉ", "a1", *("".join(pick.choices("abcde", k=3)) for _ in range(60))]
    texts = [" ".join(pick.choices(vocabulary[:pick.randint(2, 60)], k=pick.randint(1, 80))) for _ in range(count)]
    return [None, "", " \n.,", "a_b-c\x00d", texts[0], texts[0], texts[0], " ".join(texts), *texts]


@pytest.mark.parametrize("shard", [16, 8192])
def test_search_finds_the_same_as_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    docs = list(enumerate(made_up_texts(150), 10))
    items = [(1, docs[10][1]), (2, "ÉTÉ i a1, STRAßE"), (3, None), (4, ""), (5, "unheard"), (6, docs[4][1])]
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in docs], "doc_id long, text string, id int, rank string")
    asked = spark.createDataFrame([(i, text, 1) for i, text in items], "item_id long, text string, id int")
    for count in (3, 50):
        found = search_documents(asked, table.repartition(3), count)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == ranked(items, docs, count)
    assert search_documents(asked, table.limit(0)).count() == 0
    assert search_documents(asked.limit(0), table).count() == 0


def test_repeated_documents_and_split_items(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "fox red"), (None, "blue")], "item_id long, text string")
    assert [row[:3] for row in search_documents(items, docs).orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 1)]


def products(queries, vectors, count):
    units = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query in queries:
        if query in units:
            scores = sorted((-sum(a * b for a, b in zip(units[query], v, strict=False)), i) for i, v in units.items() if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_neighbours_equal_all_products(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "GUIDES", 20)
    monkeypatch.setattr(vector_search, "TASK_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(x) for x in scale * (centres[i % 6] + 0.2 * draw.normal(size=8)) * draw.uniform(0.1, 2)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 430)]
    rows += [(430, None), (431, []), (432, [1.0, None]), (433, [float("nan")] * 8), (434, [float("inf")] * 8), (435, [0.0] * 8), (440, [5.0])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, id int, query string")
    found = highest_products(table.where("vec_id % 20 = 0 or vec_id > 425"), table)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == products([i for i, _ in rows if i % 20 == 0 or i > 425], rows, 5)
    assert highest_products(table.limit(3), table.limit(0)).count() == 0
    assert highest_products(table.limit(0), table).count() == 0


def test_repeated_vectors_count_once(spark):
    table = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [2.0]), (2, [3.0]), (None, [9.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, highest_products(table, table).collect())) == [(1, 1, 2, 256 * 768), (2, 1, 1, 256 * 768)]


def test_pivots_spare_most_products():
    """Clustered vectors: only the query's own cluster has to be scored."""
    draw = np.random.default_rng(1)
    vectors = np.rint(np.repeat(draw.normal(size=(50, 4)) * 1000, 40, axis=0) + draw.normal(size=(2000, 4))).astype(np.int64)
    radius = float(np.sqrt((vectors ** 2).sum(axis=1).max())) + 1
    unit = vector_search.lifted(vectors, radius)
    pivots = vector_search.far_apart(unit[::3], 24)
    searcher = vector_search.Searcher(np.arange(20), vectors[:20], pivots, radius, 5, (np.arange(0, 2000, 7), vectors[::7]))
    scored = []
    monitored = searcher.visit

    def visit(query, ids, rows, order, bounds):
        scored.append(int((bounds >= searcher.floor[query]).sum()))
        monitored(query, ids, rows, order, bounds)
    searcher.visit = visit
    searcher.add(np.arange(2000), vectors, vector_search.angles(unit, pivots))
    assert sum(scored) < 0.2 * 20 * 2000


def plain_example(doc, text):
    """The same example by slicing strings."""
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_sliced_strings(spark, monkeypatch):
    monkeypatch.setattr(fill_middle, "RARITY", 4)
    pick = random.Random(9)
    passage = "".join(pick.choices("aé漢😀 <>PSM\n", k=900))
    texts = ["", "a", "<P>", "a<S", ">b", "😀" * 5000, passage * 40, passage, passage[3:], "é" + passage, "a<M>" + passage]
    texts += ["".join(pick.choices("aé漢😀 <>PSM\n", k=pick.randint(0, 300))) for _ in range(200)]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, (3, texts[3], 1, "x"), (900, None, 1, "x")], "doc_id long, text string, n int, form string")
    examples = fill_in_the_middle(table.repartition(3)).withColumn("text", restored(F.col("form"), F.col("output"))).collect()
    assert len(examples) == len(texts) + 2
    for doc, *example, text in examples:
        given = texts[doc] if doc < 900 else ""
        assert tuple(example) == plain_example(doc, given)
        assert text == given
    assert fill_in_the_middle(table.limit(0)).count() == 0


def test_chunks_follow_the_content_and_are_read_once():
    pick = random.Random(2)
    passage = bytes(pick.choices(range(97, 123), k=60_000))
    chunks = Chunks()
    def text(raw):
        return Text(raw, chunk_ends(np.frombuffer(raw, np.uint8)).tolist(), chunks)
    text(passage)
    known = len(chunks.known)
    assert known > 20
    moved = text(b"another beginning " + passage)
    assert len(chunks.known) <= known + 2
    assert moved.characters == len(passage) + 18
    small = Chunks(limit=5000)
    assert Text(passage, chunk_ends(np.frombuffer(passage, np.uint8)).tolist(), small).characters == 60_000
    assert small.held <= 5000 + 8392


def test_pieces_hash_as_one(monkeypatch):
    data = np.random.default_rng(4).integers(0, 256, 50_000).astype(np.uint8)
    whole = chunk_ends(data)
    monkeypatch.setattr(fill_middle, "PIECE", 1000)
    assert (chunk_ends(data) == whole).all() and len(whole) > 10
